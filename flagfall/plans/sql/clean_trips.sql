-- The latest extraction of every usable landed trip.
SELECT DISTINCT ON (pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount, taxi_type)
    pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount, taxi_type,
    passenger_count, trip_distance, payment_type, payment_type_name, tip_amount, total_amount, vendor_id,
    ratecode_id, store_and_fwd_flag, extra, mta_tax, tolls_amount, improvement_surcharge, congestion_surcharge,
    extracted_at
FROM trip_extracts
LEFT JOIN payment_lookup ON payment_type_id = payment_type
WHERE pickup_datetime::DATE BETWEEN DATE '2019-01-01' AND DATE '2025-11-29'
    AND COLUMNS(['dropoff_datetime', 'pu_location_id', 'do_location_id']) IS NOT NULL
ORDER BY
    extracted_at DESC, total_amount DESC, passenger_count, trip_distance, payment_type, tip_amount, vendor_id,
    ratecode_id, store_and_fwd_flag, extra, mta_tax, tolls_amount, improvement_surcharge, congestion_surcharge
