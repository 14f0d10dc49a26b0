-- One day of feed B in the common order columns.
WITH conformed AS (
  SELECT 'B' AS feed, order_id, CAST(area AS VARCHAR) AS area, starting_name AS start_name, starting_lng AS start_lng, starting_lat AS start_lat, dest_name, dest_lng, dest_lat, strptime(concat(year, month, day), '%Y%m%d')::DATE AS run_date FROM ride_orders WHERE concat(year, month, day) = '20260305'
)
SELECT feed, order_id, CAST(area AS BIGINT) AS area, start_name, start_lng, start_lat, dest_name, dest_lng, dest_lat FROM conformed
