-- Taxi feed points converted from BD-09 to GCJ-02, every day.
WITH t AS (SELECT order_id, (CASE WHEN NOT coalesce(regexp_full_match(srclng, '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(srclng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(srclng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(srclng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(srclng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END) AS a, (CASE WHEN NOT coalesce(regexp_full_match(srclat, '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(srclat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(srclat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(srclat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(srclat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END) AS b, (CASE WHEN NOT coalesce(regexp_full_match(destlng, '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(destlng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(destlng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(destlng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(destlng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END) AS c, (CASE WHEN NOT coalesce(regexp_full_match(destlat, '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(destlat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(destlat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(destlat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(destlat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END) AS d FROM taxi_orders WHERE (CASE WHEN NOT coalesce(regexp_full_match(srclng, '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(srclng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(srclng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(srclng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(srclng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END) IS NOT NULL AND NOT isinf((CASE WHEN NOT coalesce(regexp_full_match(srclng, '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(srclng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(srclng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(srclng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(srclng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END)) AND (CASE WHEN NOT coalesce(regexp_full_match(srclat, '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(srclat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(srclat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(srclat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(srclat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END) IS NOT NULL AND NOT isinf((CASE WHEN NOT coalesce(regexp_full_match(srclat, '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(srclat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(srclat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(srclat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(srclat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END)) AND (CASE WHEN NOT coalesce(regexp_full_match(destlng, '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(destlng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(destlng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(destlng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(destlng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END) IS NOT NULL AND NOT isinf((CASE WHEN NOT coalesce(regexp_full_match(destlng, '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(destlng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(destlng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(destlng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(destlng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END)) AND (CASE WHEN NOT coalesce(regexp_full_match(destlat, '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(destlat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(destlat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(destlat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(destlat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END) IS NOT NULL AND NOT isinf((CASE WHEN NOT coalesce(regexp_full_match(destlat, '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(destlat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(destlat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(destlat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(destlat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END)))
    SELECT order_id, (CASE WHEN a < 1 OR b < 1 THEN 0.0::DOUBLE WHEN isinf(a) OR isinf(b) THEN NULL ELSE round((sqrt((a - 0.0065::DOUBLE)*(a - 0.0065::DOUBLE) + (b - 0.006::DOUBLE)*(b - 0.006::DOUBLE)) - 0.00002::DOUBLE * sin((b - 0.006::DOUBLE) * (3000 * 0.0174532925194::DOUBLE))) * cos((atan2((b - 0.006::DOUBLE), (a - 0.0065::DOUBLE)) - 0.000003::DOUBLE * cos((a - 0.0065::DOUBLE) * (3000 * 0.0174532925194::DOUBLE)))) * 10000000.0::DOUBLE) / 10000000.0::DOUBLE END) AS src_lng, (CASE WHEN a < 1 OR b < 1 THEN 0.0::DOUBLE WHEN isinf(a) OR isinf(b) THEN NULL ELSE round((sqrt((a - 0.0065::DOUBLE)*(a - 0.0065::DOUBLE) + (b - 0.006::DOUBLE)*(b - 0.006::DOUBLE)) - 0.00002::DOUBLE * sin((b - 0.006::DOUBLE) * (3000 * 0.0174532925194::DOUBLE))) * sin((atan2((b - 0.006::DOUBLE), (a - 0.0065::DOUBLE)) - 0.000003::DOUBLE * cos((a - 0.0065::DOUBLE) * (3000 * 0.0174532925194::DOUBLE)))) * 10000000.0::DOUBLE) / 10000000.0::DOUBLE END) AS src_lat, (CASE WHEN c < 1 OR d < 1 THEN 0.0::DOUBLE WHEN isinf(c) OR isinf(d) THEN NULL ELSE round((sqrt((c - 0.0065::DOUBLE)*(c - 0.0065::DOUBLE) + (d - 0.006::DOUBLE)*(d - 0.006::DOUBLE)) - 0.00002::DOUBLE * sin((d - 0.006::DOUBLE) * (3000 * 0.0174532925194::DOUBLE))) * cos((atan2((d - 0.006::DOUBLE), (c - 0.0065::DOUBLE)) - 0.000003::DOUBLE * cos((c - 0.0065::DOUBLE) * (3000 * 0.0174532925194::DOUBLE)))) * 10000000.0::DOUBLE) / 10000000.0::DOUBLE END) AS dest_lng, (CASE WHEN c < 1 OR d < 1 THEN 0.0::DOUBLE WHEN isinf(c) OR isinf(d) THEN NULL ELSE round((sqrt((c - 0.0065::DOUBLE)*(c - 0.0065::DOUBLE) + (d - 0.006::DOUBLE)*(d - 0.006::DOUBLE)) - 0.00002::DOUBLE * sin((d - 0.006::DOUBLE) * (3000 * 0.0174532925194::DOUBLE))) * sin((atan2((d - 0.006::DOUBLE), (c - 0.0065::DOUBLE)) - 0.000003::DOUBLE * cos((c - 0.0065::DOUBLE) * (3000 * 0.0174532925194::DOUBLE)))) * 10000000.0::DOUBLE) / 10000000.0::DOUBLE END) AS dest_lat FROM t
