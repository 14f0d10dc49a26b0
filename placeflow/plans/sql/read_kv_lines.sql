-- Load lines with exactly two tab-separated fields after stripping ASCII white space.
WITH f AS (SELECT line_id, string_split(regexp_replace(line, '^[ \t\n\r\v\f]+|[ \t\n\r\v\f]+$', '', 'g'), chr(9)) AS p FROM catalog_lines)
    SELECT line_id, p[1] AS key, p[2] AS value FROM f WHERE len(p) = 2
