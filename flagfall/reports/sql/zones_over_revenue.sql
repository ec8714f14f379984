-- The three biggest zone names with over 13,000 of green revenue on 18 November 2019.
SELECT (row_number() OVER (ORDER BY total_revenue DESC, zone))::INTEGER AS zone_rank, zone, total_revenue
FROM (
    SELECT zone, sum(total_amount::DECIMAL(18, 3))::DECIMAL(28, 3) AS total_revenue
    FROM green_tripdata JOIN taxi_zone_lookup ON locationid = pulocationid
    WHERE lpep_pickup_datetime::DATE = DATE '2019-11-18'
    GROUP BY zone
)
WHERE total_revenue > 13000
QUALIFY zone_rank <= 3
