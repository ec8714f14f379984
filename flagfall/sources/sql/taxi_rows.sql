-- The raw rows of both taxi services under common names.
SELECT *, taxi_type || '_tripdata' AS source_table, date_trunc('month', pickup_datetime)::DATE AS pickup_month
FROM (
    SELECT
        'yellow' AS taxi_type,
        'Yellow' AS service_type,
        * REPLACE (ratecodeid::VARCHAR AS ratecodeid)
            RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime)
    FROM yellow_tripdata
    UNION ALL BY NAME
    SELECT
        'green' AS taxi_type,
        'Green' AS service_type,
        * RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime)
    FROM green_tripdata
)
