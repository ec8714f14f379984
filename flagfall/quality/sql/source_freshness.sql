-- The age of each raw table's newest pickup at noon on 2 January 2021.
SELECT
    source_table,
    latest_pickup,
    date_diff('second', latest_pickup, TIMESTAMP '2021-01-02 12:00:00') AS age_seconds,
    CASE
        WHEN age_seconds IS NULL OR age_seconds > 172800 THEN 'error'
        WHEN age_seconds > 86400 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM (
    SELECT 'yellow_tripdata', max(tpep_pickup_datetime) FROM yellow_tripdata
    UNION ALL SELECT 'green_tripdata', max(lpep_pickup_datetime) FROM green_tripdata
    UNION ALL SELECT 'fhv_tripdata', max(pickup_datetime) FROM fhv_tripdata
) newest (source_table, latest_pickup)
