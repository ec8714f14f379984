-- Revenue, trips and means by pickup zone name, month and service.
-- uses: fct_trips
SELECT
    ifnull(pickup_zone, 'Unknown Zone') AS pickup_zone,
    date_trunc('month', pickup_datetime)::DATE AS revenue_month,
    service_type,
    sum(fare_amount)::DECIMAL(28, 3) AS revenue_monthly_fare,
    sum(COLUMNS('^(extra|mta_tax|tip_amount|tolls_amount|ehail_fee|improvement_surcharge|total_amount)$'))
        ::DECIMAL(28, 3) AS "revenue_monthly_\1",
    count(*) AS total_monthly_trips,
    avg(COLUMNS('^(passenger_count|trip_distance)$')) AS "avg_monthly_\1"
FROM fct_trips
GROUP BY 1, 2, 3
