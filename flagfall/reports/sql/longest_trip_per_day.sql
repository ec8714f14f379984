-- Each day's longest green trip under 100 miles.
SELECT DISTINCT ON (pickup_date) lpep_pickup_datetime::DATE AS pickup_date, trip_distance, lpep_pickup_datetime
FROM green_feed
WHERE trip_distance < 100 AND lpep_pickup_datetime IS NOT NULL
ORDER BY trip_distance DESC, lpep_pickup_datetime
