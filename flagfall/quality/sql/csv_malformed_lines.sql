-- The CSV lines that do not fit their service's fields: t is a time, i an integer, d a decimal and s any text.
-- uses: split_csv_lines
WITH lines AS (
    SELECT *, if(starts_with(file_name, 'yellow_'), 'sttidssssidddddddd', 'sttssssidddddddddiid') AS kinds
    FROM split_csv_lines
    WHERE line_no != 1 AND (starts_with(file_name, 'yellow_') OR starts_with(file_name, 'green_'))
),
cells AS (
    SELECT file_name, line_no, line_text, len(fields) IS DISTINCT FROM length(kinds) AS miscounted,
        unnest(string_split(kinds, '')) AS kind, unnest(fields) AS field
    FROM lines
)
SELECT
    file_name,
    line_no,
    CASE
        WHEN bool_or(miscounted) THEN 'field_count'
        WHEN bool_or(kind = 't' AND field != ifnull(
            strftime(try_strptime(field, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S'), field || '?'
        )) THEN 'bad_timestamp'
        WHEN bool_or(field IS NOT NULL AND CASE kind
            WHEN 'i' THEN NOT regexp_full_match(field, '[+-]?\d+') OR TRY_CAST(field AS INTEGER) IS NULL
            WHEN 'd' THEN NOT regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)')
        END) THEN 'bad_number'
    END AS reason,
    line_text
FROM cells
GROUP BY file_name, line_no, line_text
HAVING reason IS NOT NULL
