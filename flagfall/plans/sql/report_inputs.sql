-- The clean trips' measures at three decimals, with a name for every payment.
-- uses: clean_trips
SELECT
    pickup_datetime,
    taxi_type,
    ifnull(payment_type_name, 'unknown') AS payment_type_name,
    passenger_count::DECIMAL(18, 3) AS passengers,
    trip_distance::DECIMAL(18, 3) AS miles,
    fare_amount::DECIMAL(18, 3) AS fare,
    tip_amount::DECIMAL(18, 3) AS tip,
    total_amount::DECIMAL(18, 3) AS total
FROM clean_trips
