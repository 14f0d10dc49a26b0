-- One day of feed A in the common order columns.
WITH conformed AS (
  SELECT 'A' AS feed, order_id, area, address AS start_name, srclng AS start_lng, srclat AS start_lat, destination AS dest_name, destlng AS dest_lng, destlat AS dest_lat, strptime(concat(year, month, day), '%Y%m%d')::DATE AS run_date FROM taxi_orders WHERE concat(year, month, day) = '20260305'
)
SELECT feed, order_id, area, start_name, start_lng, start_lat, dest_name, dest_lng, dest_lat FROM conformed
