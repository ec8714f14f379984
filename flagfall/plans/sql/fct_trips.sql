-- Every trip with the names of its zones and its duration.
-- uses: trips_enriched
SELECT
    trip_id, vendor_id, service_type, rate_code_id,
    pickup_location_id, origin.borough AS pickup_borough, origin.zone AS pickup_zone,
    dropoff_location_id, destination.borough AS dropoff_borough, destination.zone AS dropoff_zone,
    pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
    date_diff('minute', pickup_datetime, dropoff_datetime) AS trip_duration_minutes,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
    payment_type, payment_type_description
FROM trips_enriched
LEFT JOIN taxi_zone_lookup origin ON origin.locationid = pickup_location_id
LEFT JOIN taxi_zone_lookup destination ON destination.locationid = dropoff_location_id
