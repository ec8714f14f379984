-- The narrowest type that fits all values, per CSV file and header field.
-- uses: split_csv_lines
WITH cells AS (
    SELECT file_name, line_no, len(fields) AS width, generate_subscripts(fields, 1)::INTEGER AS field_no,
        unnest(fields) AS field
    FROM split_csv_lines
)
SELECT
    h.file_name,
    h.field_no,
    ifnull(h.field, '') AS column_name,
    count(v.field) AS value_count,
    CASE
        WHEN count(v.field) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(v.field, '[+-]?\d+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(v.field, '[+-]?(\d+\.?\d*|\.\d+)')) THEN 'double'
        WHEN bool_and(
            strftime(try_strptime(v.field, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') IS NOT DISTINCT FROM v.field
        ) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM (FROM cells WHERE line_no = 1) h
LEFT JOIN (FROM cells WHERE line_no != 1 AND field != '') v USING (file_name, width, field_no)
GROUP BY 1, 2, 3
