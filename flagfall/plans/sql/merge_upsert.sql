-- Each trip as the last extraction that holds it left it.
SELECT DISTINCT ON (pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount, taxi_type)
    pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount, taxi_type,
    payment_type, tip_amount, total_amount, extracted_at
FROM trip_extracts
WHERE COLUMNS(['pickup_datetime', 'dropoff_datetime', 'pu_location_id', 'do_location_id', 'fare_amount']) IS NOT NULL
ORDER BY extracted_at DESC, total_amount DESC, payment_type, tip_amount
