-- The three best-earning pickup zones of each service and month.
-- uses: monthly_zone_revenue
SELECT
    service_type,
    revenue_month,
    (row_number() OVER (same_month ORDER BY revenue_monthly_total_amount DESC, pickup_zone))::INTEGER AS zone_rank,
    pickup_zone,
    revenue_monthly_total_amount AS total_revenue,
    total_revenue::DOUBLE / nullif(sum(revenue_monthly_total_amount) OVER same_month, 0)::DOUBLE AS revenue_share
FROM monthly_zone_revenue
WHERE revenue_month IS NOT NULL AND revenue_monthly_total_amount IS NOT NULL
WINDOW same_month AS (PARTITION BY service_type, revenue_month)
QUALIFY zone_rank <= 3
