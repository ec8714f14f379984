-- Each CSV line's fields without their quotes. An unquoted empty field is null, and so is a line with an open quote.
SELECT
    *,
    CASE WHEN len(string_split(line_text, '"')) % 2 = 1 THEN [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE nullif(field, '') END
        FOR field IN regexp_extract_all(line_text || ',', '((?:[^",]|"[^"]*")*),', 1)
    ] END AS fields
FROM trip_csv_lines
