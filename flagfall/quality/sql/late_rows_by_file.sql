-- How each file's pickups lie to its month and to the latest pickup of all earlier files.
-- uses: taxi_rows
WITH taken AS (FROM taxi_rows WHERE vendorid IS NOT NULL),
marks AS (
    SELECT file_month, (SELECT max(pickup_datetime) FROM taken t WHERE t.file_month < f.file_month) AS mark
    FROM (SELECT DISTINCT file_month FROM taken) f
)
SELECT
    service_type,
    file_month,
    count(*) AS row_count,
    count(*) FILTER (pickup_month < file_month) AS late_rows,
    count(*) FILTER (pickup_month = file_month) AS on_time_rows,
    count(*) FILTER (pickup_month > file_month) AS early_rows,
    count(*) FILTER (pickup_month IS NULL) AS undated_rows,
    mark,
    count(*) FILTER (pickup_datetime <= mark) AS behind_mark_rows
FROM taken JOIN marks USING (file_month)
GROUP BY ALL
