-- The median and 90th-percentile minutes of every route.
-- uses: fct_trips
SELECT
    service_type,
    pickup_location_id,
    dropoff_location_id,
    count(*) AS trip_count,
    list_sort(list(trip_duration_minutes))[(count(*) + 1) // 2] AS median_minutes,
    list_sort(list(trip_duration_minutes))[(9 * count(*) + 9) // 10] AS p90_minutes
FROM fct_trips
WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AND trip_duration_minutes >= 0
GROUP BY ALL
