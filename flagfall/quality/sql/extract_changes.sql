-- Per extraction, the trips that were new, unchanged or changed since they were last seen.
WITH contents AS (
    SELECT
        (pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount) AS trip,
        taxi_type,
        extracted_at,
        list_sort(list(DISTINCT (payment_type, tip_amount, total_amount))) AS content
    FROM trip_extracts
    GROUP BY ALL
)
SELECT
    extracted_at,
    taxi_type,
    count(*) AS trip_count,
    count(*) FILTER (earlier IS NULL) AS new_trips,
    count(*) FILTER (earlier IS NOT DISTINCT FROM content) AS unchanged_trips,
    count(earlier) FILTER (earlier IS DISTINCT FROM content) AS changed_trips
FROM (SELECT *, lag(content) OVER (PARTITION BY trip, taxi_type ORDER BY extracted_at) AS earlier FROM contents)
GROUP BY ALL
