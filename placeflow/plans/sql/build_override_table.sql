-- The clean override lookup table.
WITH f AS (SELECT line_id, line, string_split(line, chr(9)) AS p FROM override_lines),
    c AS (
      SELECT line_id, line, (CASE WHEN coalesce(regexp_full_match(p[2], '[ \t\n\r\v\f]*[+-]?[0-9]+[ \t\n\r\v\f]*'), false) THEN TRY_CAST(regexp_replace(p[2], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g') AS BIGINT) END) AS area, p[3] AS name, (CASE WHEN NOT coalesce(regexp_full_match(p[5], '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(p[5], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(p[5], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(p[5], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(p[5], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END) AS lng, (CASE WHEN NOT coalesce(regexp_full_match(p[6], '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(p[6], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(p[6], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(p[6], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(p[6], '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END) AS lat FROM f
    ),
    r AS (
      SELECT *, CASE WHEN area IS NULL THEN 'area' WHEN name IS NULL THEN 'name' WHEN lng IS NULL THEN 'lng' WHEN lat IS NULL THEN 'lat' END AS reason FROM c
    )
SELECT area, name, arg_max(lng, line_id) AS lng, arg_max(lat, line_id) AS lat, max(line_id) AS line_id FROM r WHERE reason IS NULL GROUP BY area, name
