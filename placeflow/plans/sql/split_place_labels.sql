-- Feed B labels split into name and address, two rows per order.
WITH labels AS (
      SELECT order_id, 'from' AS direction, starting_name AS label FROM ride_orders
      UNION ALL SELECT order_id, 'to', dest_name FROM ride_orders
    ), parts AS (SELECT *, string_split(label, '|') AS p FROM labels)
    SELECT order_id, direction, label,
      CASE WHEN label IS NULL OR len(p) > 2 THEN NULL WHEN len(p) = 1 THEN p[1] ELSE p[2] END AS name,
      CASE WHEN label IS NULL OR len(p) > 2 THEN NULL WHEN len(p) = 1 THEN '' ELSE p[1] END AS address,
      (label IS NOT NULL AND len(p) <= 2) AS valid
    FROM parts
