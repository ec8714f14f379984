-- All rows of each key from the last extraction that holds it; rows with a null in the key pile up.
SELECT
    taxi_type, vendor_id, pickup_datetime, pu_location_id,
    dropoff_datetime, fare_amount, tip_amount, total_amount, extracted_at
FROM trip_extracts
QUALIFY vendor_id IS NULL OR pickup_datetime IS NULL OR pu_location_id IS NULL
    OR extracted_at = max(extracted_at) OVER (PARTITION BY taxi_type, vendor_id, pickup_datetime, pu_location_id)
