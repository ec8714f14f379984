-- Green trips that name a vendor, under standard names and types.
SELECT
    vendorid AS vendor_id,
    CASE WHEN regexp_full_match(ratecodeid, '\s*[+-]?\d+\s*') THEN TRY_CAST(ratecodeid AS INTEGER) END AS rate_code_id,
    pulocationid AS pickup_location_id,
    dolocationid AS dropoff_location_id,
    lpep_pickup_datetime AS pickup_datetime,
    lpep_dropoff_datetime AS dropoff_datetime,
    store_and_fwd_flag,
    passenger_count,
    trip_distance::DECIMAL(18, 3) AS trip_distance,
    trip_type,
    COLUMNS('_amount$|^extra$|^mta_tax$|^ehail_fee$|^improvement_surcharge$')::DECIMAL(18, 3),
    payment_type
FROM green_tripdata
WHERE vendorid IS NOT NULL
