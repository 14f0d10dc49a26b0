-- Feed C labels composed from address and name, every day.
SELECT order_id, (CASE WHEN trim(from_address, ' ') = '' THEN from_name ELSE concat_ws('|', from_address, from_name) END) AS start_label, (CASE WHEN trim(to_address, ' ') = '' THEN to_name ELSE concat_ws('|', to_address, to_name) END) AS dest_label FROM pool_orders
