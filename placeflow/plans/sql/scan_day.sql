-- One day of feed B by its partition columns, every column unchanged.
SELECT * FROM ride_orders WHERE concat(year, month, day) = '20260305'
