-- Each payment method's share of trips, revenue and tip rate.
-- uses: fct_trips
SELECT
    service_type,
    pickup_month,
    payment_type_description,
    count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY service_type, pickup_month) AS trip_share,
    sum(total_amount)::DECIMAL(28, 3) AS total_revenue,
    sum(tip_amount)::DOUBLE / nullif(sum(fare_amount), 0)::DOUBLE AS tip_rate
FROM (SELECT *, date_trunc('month', pickup_datetime)::DATE AS pickup_month FROM fct_trips)
GROUP BY 1, 2, 3
