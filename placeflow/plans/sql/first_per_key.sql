-- The first entry per key in file order.
WITH f AS (SELECT line_id, string_split(regexp_replace(line, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g'), chr(9)) AS p FROM catalog_lines),
    kv AS (SELECT line_id, p[1] AS key, p[2] AS value FROM f WHERE len(p) = 2)
SELECT key, arg_min(value, line_id) AS value, min(line_id) AS line_id FROM kv GROUP BY key
