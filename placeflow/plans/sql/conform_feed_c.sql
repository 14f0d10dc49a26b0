-- One day of feed C in the common order columns.
WITH conformed AS (
  SELECT 'C' AS feed, order_id, CAST(from_area_id AS VARCHAR) AS area, (CASE WHEN trim(from_address, ' ') = '' THEN from_name ELSE concat_ws('|', from_address, from_name) END) AS start_name, from_lng AS start_lng, from_lat AS start_lat, (CASE WHEN trim(to_address, ' ') = '' THEN to_name ELSE concat_ws('|', to_address, to_name) END) AS dest_name, to_lng AS dest_lng, to_lat AS dest_lat, strptime(concat(year, month, day), '%Y%m%d')::DATE AS run_date FROM pool_orders WHERE concat(year, month, day) = '20260305'
)
SELECT feed, order_id, CAST(area AS BIGINT) AS area, start_name, start_lng, start_lat, dest_name, dest_lng, dest_lat FROM conformed
