-- The pickup zone with the most green revenue in 2020.
-- uses: monthly_zone_revenue
SELECT pickup_zone, sum(revenue_monthly_total_amount)::DECIMAL(28, 3) AS total_revenue
FROM monthly_zone_revenue
WHERE service_type = 'Green' AND year(revenue_month) = 2020
GROUP BY pickup_zone
QUALIFY row_number() OVER (ORDER BY total_revenue DESC, pickup_zone) = 1
