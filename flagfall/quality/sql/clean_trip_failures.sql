-- The clean trips that fail a row check. Cleaning itself rules out the other null checks.
-- uses: clean_trips
SELECT 'not_null' AS check_name, 'fare_amount' AS column_name, * FROM clean_trips WHERE fare_amount IS NULL
UNION ALL
SELECT 'accepted_values', 'taxi_type', * FROM clean_trips WHERE taxi_type NOT IN ('yellow', 'green')
UNION ALL
SELECT 'non_negative', 'trip_distance', * FROM clean_trips WHERE trip_distance < 0
