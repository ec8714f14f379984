-- For-hire trips that name a dispatching base, under standard names.
SELECT
    dispatching_base_num,
    pulocationid AS pickup_location_id,
    dolocationid AS dropoff_location_id,
    pickup_datetime,
    dropoff_datetime,
    sr_flag::VARCHAR AS sr_flag,
    affiliated_base_number
FROM fhv_tripdata
WHERE dispatching_base_num IS NOT NULL
