-- Each monthly file beside the files around it.
WITH files (source_table, file_month, row_count) AS (
    SELECT 'yellow_tripdata', file_month, count(*) FROM yellow_tripdata GROUP BY file_month
    UNION ALL SELECT 'green_tripdata', file_month, count(*) FROM green_tripdata GROUP BY file_month
    UNION ALL SELECT 'fhv_tripdata', file_month, count(*) FROM fhv_tripdata GROUP BY file_month
    UNION ALL SELECT 'yellow_feed', file_month, count(*) FROM yellow_feed GROUP BY file_month
    UNION ALL SELECT 'green_feed', file_month, count(*) FROM green_feed GROUP BY file_month
)
SELECT
    *,
    ifnull(date_diff('month', lag(file_month) OVER source, file_month) - 1, 0)::INTEGER AS months_missing,
    ifnull(
        2 * row_count < median(row_count) OVER (source ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW),
        false
    ) AS is_thin
FROM files
WINDOW source AS (PARTITION BY source_table ORDER BY file_month)
