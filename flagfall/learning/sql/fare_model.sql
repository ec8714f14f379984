-- Each service's least-squares tariff from the pickups before 2020, and its error on later ones.
-- uses: taxi_rows
WITH usable AS (
    SELECT
        taxi_type,
        year(pickup_datetime) < 2020 AS training,
        trip_distance AS miles,
        date_diff('second', pickup_datetime, dropoff_datetime) / 60 AS minutes,
        fare_amount AS fare
    FROM taxi_rows
    WHERE ratecodeid = '1' AND miles > 0 AND miles < 100 AND fare > 0 AND fare <= 500 AND minutes > 0 AND minutes <= 180
),
-- The minute rate is the slope of the fare on the part of the minutes that the miles do not explain.
minute_rates AS (
    SELECT taxi_type, regr_slope(fare, minutes - minutes_per_mile * miles) AS per_minute
    FROM (
        SELECT *, regr_slope(minutes, miles) OVER (PARTITION BY taxi_type) AS minutes_per_mile
        FROM usable
        WHERE training
    )
    GROUP BY ALL
    HAVING isfinite(per_minute)
),
tariffs AS (
    SELECT
        taxi_type,
        regr_intercept(fare - per_minute * minutes, miles) AS intercept,
        regr_slope(fare - per_minute * minutes, miles) AS per_mile,
        per_minute
    FROM usable JOIN minute_rates USING (taxi_type)
    WHERE training
    GROUP BY taxi_type, per_minute
)
SELECT
    taxi_type,
    count(*) FILTER (training) AS train_rows,
    count(*) FILTER (NOT training) AS test_rows,
    intercept,
    per_mile,
    per_minute,
    sqrt(avg((fare - intercept - per_mile * miles - per_minute * minutes) ** 2) FILTER (NOT training)) AS test_rmse
FROM usable LEFT JOIN tariffs USING (taxi_type)
GROUP BY taxi_type, intercept, per_mile, per_minute
