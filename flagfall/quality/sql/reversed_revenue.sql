-- The fact trips whose least total among the raw rows with the same key and dropoff is their own total negated.
-- uses: trips_unioned, fct_trips
WITH least_totals AS (
    SELECT service_type, vendor_id, pickup_datetime, pickup_location_id, dropoff_datetime, min(total_amount) AS amount
    FROM trips_unioned
    GROUP BY ALL
),
trips AS (
    SELECT f.*, total_amount > 0 AND amount = -total_amount AS reversed
    FROM fct_trips f
    JOIN least_totals t
        ON t.service_type = f.service_type AND t.vendor_id = f.vendor_id
        AND t.pickup_datetime IS NOT DISTINCT FROM f.pickup_datetime
        AND t.pickup_location_id IS NOT DISTINCT FROM f.pickup_location_id
        AND t.dropoff_datetime IS NOT DISTINCT FROM f.dropoff_datetime
)
SELECT
    service_type,
    date_trunc('month', pickup_datetime)::DATE AS pickup_month,
    count(*) AS trip_count,
    count(*) FILTER (reversed) AS reversed_trips,
    sum(total_amount)::DECIMAL(28, 3) AS fact_revenue,
    ifnull(sum(total_amount) FILTER (reversed), 0)::DECIMAL(28, 3) AS reversed_revenue
FROM trips
GROUP BY ALL
