-- Monthly trip counts under the three keys.
-- uses: taxi_rows
SELECT
    taxi_type,
    pickup_month,
    count(*) AS row_count,
    count(DISTINCT (
        vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, fare_amount, trip_distance
    )) AS by_load_key,
    count(DISTINCT (vendorid, pickup_datetime, pulocationid)) AS by_fact_key,
    count(DISTINCT (pickup_datetime, dropoff_datetime, pulocationid, dolocationid, fare_amount)) AS by_window_key
FROM taxi_rows
GROUP BY ALL
