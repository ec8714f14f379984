-- The zone name with the most green revenue on 18 November 2025.
SELECT zone, sum(total_amount::DECIMAL(18, 3))::DECIMAL(28, 3) AS total_revenue
FROM green_feed JOIN taxi_zone_lookup ON locationid = pulocationid
WHERE lpep_pickup_datetime::DATE = DATE '2025-11-18'
GROUP BY zone
QUALIFY row_number() OVER (ORDER BY total_revenue DESC, zone) = 1
