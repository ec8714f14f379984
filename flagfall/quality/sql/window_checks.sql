-- The failures of the date-window job's 16 checks.
-- uses: clean_trips, trips_report
WITH nulls AS (
    SELECT 'payment_lookup' AS model, count(*) - count(COLUMNS(*)) AS "\0" FROM payment_lookup
    UNION ALL BY NAME
    SELECT 'clean_trips' AS model, count(*) - count(COLUMNS([
        'pickup_datetime', 'dropoff_datetime', 'pu_location_id', 'do_location_id', 'fare_amount', 'taxi_type'
    ])) AS "\0"
    FROM clean_trips
    UNION ALL BY NAME
    SELECT 'trips_report' AS model, count(*) - count(COLUMNS(['pickup_datetime', 'taxi_type'])) AS "\0"
    FROM trips_report
),
counts (model, check_name, column_name, failures) AS (
    SELECT model, 'not_null', name, value FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (model)))
    UNION ALL SELECT 'payment_lookup', 'unique', 'payment_type_id', count(*)
    FROM (SELECT 1 FROM payment_lookup GROUP BY payment_type_id HAVING count(payment_type_id) > 1)
    UNION ALL SELECT 'clean_trips', 'accepted_values', 'taxi_type', count(*)
    FROM clean_trips WHERE taxi_type NOT IN ('yellow', 'green')
    UNION ALL SELECT 'clean_trips', 'non_negative', 'trip_distance', count(*) FROM clean_trips WHERE trip_distance < 0
    UNION ALL SELECT 'trips_report', 'positive', 'trip_count', count(*) FROM trips_report WHERE trip_count <= 0
    UNION ALL SELECT 'clean_trips', 'row_count_positive', '*', (count(*) = 0)::BIGINT FROM clean_trips
    UNION ALL SELECT 'trips_report', 'row_count_positive', '*', (count(*) = 0)::BIGINT FROM trips_report
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM counts
