-- The raw taxi rows with their fingerprint and the name of their file.
-- uses: taxi_rows
SELECT
    *,
    md5(concat(
        vendorid,
        strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'),
        strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'),
        pulocationid,
        dolocationid,
        rtrim(rtrim(fare_amount::VARCHAR::DECIMAL(38, 20)::VARCHAR, '0'), '.'),
        rtrim(rtrim(trip_distance::VARCHAR::DECIMAL(38, 20)::VARCHAR, '0'), '.')
    )) AS unique_row_id,
    taxi_type || strftime(file_month, '_tripdata_%Y-%m.csv') AS filename
FROM taxi_rows
