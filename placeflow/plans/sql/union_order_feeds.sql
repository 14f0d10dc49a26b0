-- One day of the three feeds stacked, area as text.
WITH conformed AS (
  SELECT 'A' AS feed, order_id, area, address AS start_name, srclng AS start_lng, srclat AS start_lat, destination AS dest_name, destlng AS dest_lng, destlat AS dest_lat, strptime(concat(year, month, day), '%Y%m%d')::DATE AS run_date FROM taxi_orders WHERE concat(year, month, day) = '20260305'
  UNION ALL
  SELECT 'B' AS feed, order_id, CAST(area AS VARCHAR) AS area, starting_name AS start_name, starting_lng AS start_lng, starting_lat AS start_lat, dest_name, dest_lng, dest_lat, strptime(concat(year, month, day), '%Y%m%d')::DATE AS run_date FROM ride_orders WHERE concat(year, month, day) = '20260305'
  UNION ALL
  SELECT 'C' AS feed, order_id, CAST(from_area_id AS VARCHAR) AS area, (CASE WHEN trim(from_address, ' ') = '' THEN from_name ELSE concat_ws('|', from_address, from_name) END) AS start_name, from_lng AS start_lng, from_lat AS start_lat, (CASE WHEN trim(to_address, ' ') = '' THEN to_name ELSE concat_ws('|', to_address, to_name) END) AS dest_name, to_lng AS dest_lng, to_lat AS dest_lat, strptime(concat(year, month, day), '%Y%m%d')::DATE AS run_date FROM pool_orders WHERE concat(year, month, day) = '20260305'
)
SELECT feed, order_id, area, start_name, start_lng, start_lat, dest_name, dest_lng, dest_lat FROM conformed
