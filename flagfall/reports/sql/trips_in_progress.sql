-- Per service and hour, the trips under way, counted anew at every instant at which one enters the hour.
-- uses: fct_trips
WITH hours AS (
    SELECT service_type, pickup_datetime, dropoff_datetime,
        unnest(range(date_trunc('hour', pickup_datetime), dropoff_datetime, INTERVAL 1 HOUR)) AS hour_start
    FROM fct_trips
    WHERE dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 3 HOUR
),
pieces AS (
    SELECT service_type, hour_start, greatest(pickup_datetime, hour_start) AS enters,
        least(dropoff_datetime, hour_start + INTERVAL 1 HOUR) AS leaves
    FROM hours
),
totals AS (
    SELECT service_type, hour_start, count(*) AS trip_count,
        sum(date_diff('second', enters, leaves))::BIGINT AS occupied_seconds
    FROM pieces
    GROUP BY ALL
),
levels AS (
    SELECT service_type, hour_start, count(*) AS peak_trips, peak_at
    FROM (SELECT DISTINCT service_type, hour_start, enters AS peak_at FROM pieces)
    JOIN pieces USING (service_type, hour_start)
    WHERE enters <= peak_at AND peak_at < leaves
    GROUP BY ALL
)
SELECT DISTINCT ON (service_type, hour_start) *
FROM totals JOIN levels USING (service_type, hour_start)
ORDER BY peak_trips DESC, peak_at
