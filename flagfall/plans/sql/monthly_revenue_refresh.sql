-- Monthly revenue over all input, marking the months that the files from December 2020 on touch.
-- uses: monthly_zone_revenue, taxi_rows
SELECT
    m.*,
    EXISTS (
        FROM taxi_rows t
        WHERE t.file_month >= DATE '2020-12-01' AND t.vendorid IS NOT NULL
            AND t.service_type = m.service_type AND t.pickup_month IS NOT DISTINCT FROM m.revenue_month
    ) AS refreshed
FROM monthly_zone_revenue m
