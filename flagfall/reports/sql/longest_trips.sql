-- The three longest green trips under 100 miles.
SELECT
    (row_number() OVER (ORDER BY trip_distance DESC, lpep_pickup_datetime))::INTEGER AS trip_rank,
    lpep_pickup_datetime,
    trip_distance
FROM green_feed
WHERE trip_distance < 100
QUALIFY trip_rank <= 3
