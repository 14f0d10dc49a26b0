-- Top 1000 places per city and direction, ties by name, origin at the destination position.
WITH conformed AS (
  SELECT 'A' AS feed, order_id, area, address AS start_name, srclng AS start_lng, srclat AS start_lat, destination AS dest_name, destlng AS dest_lng, destlat AS dest_lat, strptime(concat(year, month, day), '%Y%m%d')::DATE AS run_date FROM taxi_orders WHERE concat(year, month, day) = '20260305'
  UNION ALL
  SELECT 'B' AS feed, order_id, CAST(area AS VARCHAR) AS area, starting_name AS start_name, starting_lng AS start_lng, starting_lat AS start_lat, dest_name, dest_lng, dest_lat, strptime(concat(year, month, day), '%Y%m%d')::DATE AS run_date FROM ride_orders WHERE concat(year, month, day) = '20260305'
  UNION ALL
  SELECT 'C' AS feed, order_id, CAST(from_area_id AS VARCHAR) AS area, (CASE WHEN trim(from_address, ' ') = '' THEN from_name ELSE concat_ws('|', from_address, from_name) END) AS start_name, from_lng AS start_lng, from_lat AS start_lat, (CASE WHEN trim(to_address, ' ') = '' THEN to_name ELSE concat_ws('|', to_address, to_name) END) AS dest_name, to_lng AS dest_lng, to_lat AS dest_lat, strptime(concat(year, month, day), '%Y%m%d')::DATE AS run_date FROM pool_orders WHERE concat(year, month, day) = '20260305'
),
parsed AS (
  SELECT *, (CASE WHEN coalesce(regexp_full_match(area, '[ \t\n\r\v\f]*[+-]?[0-9]+[ \t\n\r\v\f]*'), false) THEN TRY_CAST(regexp_replace(area, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g') AS BIGINT) END) AS area_num,
    (CASE WHEN NOT coalesce(regexp_full_match(start_lng, '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(start_lng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(start_lng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(start_lng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(start_lng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END) AS s_lng, (CASE WHEN NOT coalesce(regexp_full_match(start_lat, '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(start_lat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(start_lat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(start_lat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(start_lat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END) AS s_lat, (CASE WHEN NOT coalesce(regexp_full_match(dest_lng, '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(dest_lng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(dest_lng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(dest_lng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(dest_lng, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END) AS d_lng, (CASE WHEN NOT coalesce(regexp_full_match(dest_lat, '[ \t\n\r\v\f]*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))[ \t\n\r\v\f]*'), false) THEN NULL WHEN regexp_full_match(lower(regexp_replace(dest_lat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '[+-]?nan') THEN 'nan'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(dest_lat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '\+?inf(inity)?') THEN 'inf'::DOUBLE WHEN regexp_full_match(lower(regexp_replace(dest_lat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')), '-inf(inity)?') THEN '-inf'::DOUBLE ELSE TRY_CAST(lower(regexp_replace(dest_lat, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g')) AS DOUBLE) END) AS d_lat,
    string_split(start_name, '|') AS sp, string_split(dest_name, '|') AS dp
  FROM conformed
),
checked AS (
  SELECT feed, order_id, run_date, area_num AS area,
    CASE
      WHEN (feed = 'A' AND area_num IS NULL) OR (feed <> 'A' AND area IS NOT NULL AND area_num IS NULL) THEN 'bad_area'
      WHEN s_lng IS NULL OR s_lat IS NULL OR (feed = 'A' AND (NOT (s_lng < 1 OR s_lat < 1) AND (s_lng = 'inf'::DOUBLE OR s_lat = 'inf'::DOUBLE))) THEN 'bad_origin_coords'
      WHEN d_lng IS NULL OR d_lat IS NULL OR (feed = 'A' AND (NOT (d_lng < 1 OR d_lat < 1) AND (d_lng = 'inf'::DOUBLE OR d_lat = 'inf'::DOUBLE))) THEN 'bad_dest_coords'
      WHEN start_name IS NULL OR len(sp) > 2 THEN 'bad_origin_label'
      WHEN dest_name IS NULL OR len(dp) > 2 THEN 'bad_dest_label'
    END AS reason,
    CASE WHEN len(sp) = 1 THEN sp[1] ELSE sp[2] END AS from_name,
    CASE WHEN len(sp) = 1 THEN '' ELSE sp[1] END AS from_address,
    CASE WHEN feed = 'A' THEN (CASE WHEN s_lng < 1 OR s_lat < 1 THEN 0.0::DOUBLE WHEN isinf(s_lng) OR isinf(s_lat) THEN NULL ELSE round((sqrt((s_lng - 0.0065::DOUBLE)*(s_lng - 0.0065::DOUBLE) + (s_lat - 0.006::DOUBLE)*(s_lat - 0.006::DOUBLE)) - 0.00002::DOUBLE * sin((s_lat - 0.006::DOUBLE) * (3000 * 0.0174532925194::DOUBLE))) * cos((atan2((s_lat - 0.006::DOUBLE), (s_lng - 0.0065::DOUBLE)) - 0.000003::DOUBLE * cos((s_lng - 0.0065::DOUBLE) * (3000 * 0.0174532925194::DOUBLE)))) * 10000000.0::DOUBLE) / 10000000.0::DOUBLE END) ELSE s_lng END AS from_lng,
    CASE WHEN feed = 'A' THEN (CASE WHEN s_lng < 1 OR s_lat < 1 THEN 0.0::DOUBLE WHEN isinf(s_lng) OR isinf(s_lat) THEN NULL ELSE round((sqrt((s_lng - 0.0065::DOUBLE)*(s_lng - 0.0065::DOUBLE) + (s_lat - 0.006::DOUBLE)*(s_lat - 0.006::DOUBLE)) - 0.00002::DOUBLE * sin((s_lat - 0.006::DOUBLE) * (3000 * 0.0174532925194::DOUBLE))) * sin((atan2((s_lat - 0.006::DOUBLE), (s_lng - 0.0065::DOUBLE)) - 0.000003::DOUBLE * cos((s_lng - 0.0065::DOUBLE) * (3000 * 0.0174532925194::DOUBLE)))) * 10000000.0::DOUBLE) / 10000000.0::DOUBLE END) ELSE s_lat END AS from_lat,
    CASE WHEN len(dp) = 1 THEN dp[1] ELSE dp[2] END AS to_name,
    CASE WHEN len(dp) = 1 THEN '' ELSE dp[1] END AS to_address,
    CASE WHEN feed = 'A' THEN (CASE WHEN d_lng < 1 OR d_lat < 1 THEN 0.0::DOUBLE WHEN isinf(d_lng) OR isinf(d_lat) THEN NULL ELSE round((sqrt((d_lng - 0.0065::DOUBLE)*(d_lng - 0.0065::DOUBLE) + (d_lat - 0.006::DOUBLE)*(d_lat - 0.006::DOUBLE)) - 0.00002::DOUBLE * sin((d_lat - 0.006::DOUBLE) * (3000 * 0.0174532925194::DOUBLE))) * cos((atan2((d_lat - 0.006::DOUBLE), (d_lng - 0.0065::DOUBLE)) - 0.000003::DOUBLE * cos((d_lng - 0.0065::DOUBLE) * (3000 * 0.0174532925194::DOUBLE)))) * 10000000.0::DOUBLE) / 10000000.0::DOUBLE END) ELSE d_lng END AS to_lng,
    CASE WHEN feed = 'A' THEN (CASE WHEN d_lng < 1 OR d_lat < 1 THEN 0.0::DOUBLE WHEN isinf(d_lng) OR isinf(d_lat) THEN NULL ELSE round((sqrt((d_lng - 0.0065::DOUBLE)*(d_lng - 0.0065::DOUBLE) + (d_lat - 0.006::DOUBLE)*(d_lat - 0.006::DOUBLE)) - 0.00002::DOUBLE * sin((d_lat - 0.006::DOUBLE) * (3000 * 0.0174532925194::DOUBLE))) * sin((atan2((d_lat - 0.006::DOUBLE), (d_lng - 0.0065::DOUBLE)) - 0.000003::DOUBLE * cos((d_lng - 0.0065::DOUBLE) * (3000 * 0.0174532925194::DOUBLE)))) * 10000000.0::DOUBLE) / 10000000.0::DOUBLE END) ELSE d_lat END AS to_lat
  FROM parsed
),
valid AS (SELECT * FROM checked WHERE reason IS NULL),
endpoints AS (
  SELECT feed, order_id, run_date, 'from' AS direction, area, from_name AS name, from_address AS address, to_lng AS lng, to_lat AS lat FROM valid
  UNION ALL
  SELECT feed, order_id, run_date, 'to', area, to_name, to_address, to_lng, to_lat FROM valid
),
kept AS (SELECT * FROM endpoints WHERE (lng > 10 AND lat > 10 AND NOT isnan(lng) AND NOT isnan(lat) AND name NOT IN ('当前位置', '所选位置', '测试出发地', '测试目的地'))),
counted AS (
  SELECT direction, area, name, count(*) AS order_count,
    max({'o': order_id, 'f': feed, 'address': address, 'lng': lng, 'lat': lat}) AS rep
  FROM kept GROUP BY direction, area, name
),
ranked AS (
  SELECT direction, area,
    CAST(row_number() OVER (PARTITION BY direction, area ORDER BY order_count DESC, name ASC) AS INTEGER) AS rank,
    name, rep.address AS address, rep.lng AS lng, rep.lat AS lat, order_count
  FROM counted
)
SELECT direction, area, rank, name, address, lng, lat, order_count FROM ranked WHERE rank <= 1000
