-- Trips, revenue and mean duration between boroughs.
-- uses: fct_trips
SELECT *, trip_count / sum(trip_count) OVER (PARTITION BY service_type, pickup_borough) AS origin_share
FROM (
    SELECT
        service_type,
        ifnull(pickup_borough, 'Unknown') AS pickup_borough,
        ifnull(dropoff_borough, 'Unknown') AS dropoff_borough,
        count(*) AS trip_count,
        sum(total_amount)::DECIMAL(28, 3) AS total_revenue,
        avg(trip_duration_minutes) AS avg_duration_minutes
    FROM fct_trips
    GROUP BY 1, 2, 3
)
