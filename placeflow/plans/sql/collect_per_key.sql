-- All valid trips per destination place with their line ids ascending.
WITH f AS (SELECT line_id, line, string_split(line, '|') AS p FROM trip_lines),
    c AS (
      SELECT line_id, line, len(p) AS n,
        (CASE WHEN coalesce(regexp_full_match(p[1], '[ \t\n\r\v\f]*[+-]?[0-9]+[ \t\n\r\v\f]*'), false) THEN TRY_CAST(regexp_replace(p[1], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g') AS BIGINT) END) AS area, (CASE WHEN coalesce(regexp_full_match(p[2], '[ \t\n\r\v\f]*[+-]?[0-9]+[ \t\n\r\v\f]*'), false) THEN TRY_CAST(regexp_replace(p[2], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g') AS INTEGER) END) AS hour,
        p[3] AS from_name, p[4] AS from_address, (CASE WHEN NOT coalesce(regexp_full_match(p[5], '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(p[5], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(p[5], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(p[5], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(p[5], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END) AS from_lng, (CASE WHEN NOT coalesce(regexp_full_match(p[6], '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(p[6], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(p[6], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(p[6], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(p[6], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END) AS from_lat,
        p[7] AS to_name, p[8] AS to_address, (CASE WHEN NOT coalesce(regexp_full_match(p[9], '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(p[9], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(p[9], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(p[9], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(p[9], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END) AS to_lng, (CASE WHEN NOT coalesce(regexp_full_match(p[10], '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(p[10], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(p[10], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(p[10], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(p[10], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END) AS to_lat,
        p[11] AS order_type, (CASE WHEN coalesce(regexp_full_match(p[12], '[ \t\n\r\v\f]*[+-]?[0-9]+[ \t\n\r\v\f]*'), false) THEN TRY_CAST(regexp_replace(p[12], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g') AS INTEGER) END) AS product_id,
        CASE WHEN regexp_full_match(p[13], '([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})') AND TRY_CAST(regexp_extract(p[13], '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$', 6) AS INTEGER) < 60
          THEN try_strptime(p[13], '%Y-%m-%d %H:%M:%S') END AS trip_time,
        (CASE WHEN NOT coalesce(regexp_full_match(p[14], '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(p[14], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(p[14], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(p[14], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(p[14], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END) AS c_lng, (CASE WHEN NOT coalesce(regexp_full_match(p[15], '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(p[15], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(p[15], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(p[15], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(p[15], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END) AS c_lat
      FROM f
    ),
    t AS (
      SELECT *, CASE WHEN c_lng IS NOT NULL AND c_lat IS NOT NULL THEN c_lng ELSE 0.0 END AS current_lng,
        CASE WHEN c_lng IS NOT NULL AND c_lat IS NOT NULL THEN c_lat ELSE 0.0 END AS current_lat,
        (n >= 13 AND area IS NOT NULL AND hour IS NOT NULL AND from_lng IS NOT NULL AND from_lat IS NOT NULL
         AND to_lng IS NOT NULL AND to_lat IS NOT NULL AND product_id IS NOT NULL AND trip_time IS NOT NULL) AS ok
      FROM c
    )
SELECT area, to_name, count(*) AS trips, list_sort(list(line_id)) AS line_ids FROM t WHERE ok GROUP BY area, to_name
