-- One row per trip, with a surrogate key and a payment description.
-- uses: trips_unioned
WITH survivors AS (
    SELECT DISTINCT ON (vendor_id, pickup_datetime, pickup_location_id, service_type) *
    FROM trips_unioned
    ORDER BY
        dropoff_datetime, total_amount DESC, rate_code_id, dropoff_location_id, store_and_fwd_flag,
        passenger_count, trip_distance, trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        ehail_fee, improvement_surcharge, payment_type
)
SELECT
    md5(concat_ws(
        '-',
        vendor_id,
        coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'),
        coalesce(pickup_location_id::VARCHAR, '_dbt_utils_surrogate_key_null_'),
        service_type
    )) AS trip_id,
    vendor_id,
    service_type,
    s.* EXCLUDE (vendor_id, service_type) REPLACE (ifnull(s.payment_type, 0) AS payment_type),
    ifnull(
        (SELECT description FROM payment_type_lookup p WHERE p.payment_type = ifnull(s.payment_type, 0)), 'Unknown'
    ) AS payment_type_description
FROM survivors s
