-- The landed trips, with one time range cleaned and May 2023 removed.
-- uses: clean_trips
SELECT
    pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, fare_amount, taxi_type,
    total_amount, extracted_at
FROM (SELECT *, false AS cleaned FROM trip_extracts UNION ALL BY NAME SELECT *, true AS cleaned FROM clean_trips)
WHERE cleaned = ifnull(pickup_datetime >= '2023-02-10 12:00:00' AND pickup_datetime < '2023-04-20', false)
    AND date_trunc('month', pickup_datetime) IS DISTINCT FROM DATE '2023-05-01'
