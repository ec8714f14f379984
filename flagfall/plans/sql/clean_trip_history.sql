-- The clean trips as they stood after each extraction, kept wherever they differ from the state before.
WITH runs AS (
    SELECT run_at, lead(run_at) OVER (ORDER BY run_at) AS next_run_at
    FROM (SELECT DISTINCT extracted_at AS run_at FROM trip_extracts)
),
states AS (
    SELECT DISTINCT ON (run_at, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount, taxi_type)
        pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount, taxi_type,
        passenger_count, trip_distance, payment_type, payment_type_name, tip_amount, total_amount, vendor_id,
        ratecode_id, store_and_fwd_flag, extra, mta_tax, tolls_amount, improvement_surcharge, congestion_surcharge,
        run_at, next_run_at
    FROM trip_extracts
    JOIN runs ON extracted_at <= run_at
    LEFT JOIN payment_lookup ON payment_type_id = payment_type
    WHERE pickup_datetime::DATE BETWEEN DATE '2019-01-01' AND DATE '2025-11-29'
        AND COLUMNS(['dropoff_datetime', 'pu_location_id', 'do_location_id']) IS NOT NULL
    ORDER BY
        extracted_at DESC, total_amount DESC, passenger_count, trip_distance, payment_type, tip_amount, vendor_id,
        ratecode_id, store_and_fwd_flag, extra, mta_tax, tolls_amount, improvement_surcharge, congestion_surcharge
)
SELECT * EXCLUDE (run_at), (row_number() OVER trip)::INTEGER AS version_no, run_at AS valid_from,
    lead(run_at) OVER trip AS valid_to
FROM (SELECT * EXCLUDE (next_run_at) FROM states EXCEPT SELECT * EXCLUDE (run_at) FROM states)
WINDOW trip AS (
    PARTITION BY pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount, taxi_type
    ORDER BY run_at
)
