-- Each zone's month beside the same month a year earlier.
-- uses: monthly_zone_revenue
SELECT
    m.pickup_zone,
    m.revenue_month,
    m.service_type,
    m.revenue_monthly_total_amount AS total_revenue,
    m.total_monthly_trips AS trip_count,
    p.revenue_monthly_total_amount AS prior_revenue,
    p.total_monthly_trips AS prior_trips,
    CASE WHEN prior_revenue > 0 THEN (total_revenue - prior_revenue)::DOUBLE / prior_revenue::DOUBLE END
        AS revenue_growth
FROM monthly_zone_revenue m
LEFT JOIN monthly_zone_revenue p
    ON p.pickup_zone = m.pickup_zone AND p.service_type = m.service_type
    AND p.revenue_month = m.revenue_month - INTERVAL 12 MONTH
WHERE m.revenue_month IS NOT NULL
