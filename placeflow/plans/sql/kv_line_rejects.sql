-- Load lines the loader drops, with their field count.
WITH f AS (SELECT line_id, line, string_split(regexp_replace(line, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g'), chr(9)) AS p FROM catalog_lines)
    SELECT line_id, line, CAST(len(p) AS INTEGER) AS fields FROM f WHERE len(p) <> 2
