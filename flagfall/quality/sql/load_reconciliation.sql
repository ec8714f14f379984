-- What became of the raw taxi rows of each service and pickup month.
-- uses: taxi_rows, fct_trips
SELECT
    service_type,
    date_trunc('month', pickup_datetime)::DATE AS pickup_month,
    count(*) FILTER (is_raw) AS raw_rows,
    count(*) FILTER (vendorid IS NULL) AS no_vendor_rows,
    count(vendorid) FILTER (is_raw) - count(*) FILTER (NOT is_raw) AS duplicate_rows,
    count(*) FILTER (NOT is_raw) AS fact_rows,
    (sum(total) FILTER (is_raw))::DECIMAL(28, 3) AS raw_revenue,
    (sum(total) FILTER (NOT is_raw))::DECIMAL(28, 3) AS fact_revenue
FROM (
    SELECT true AS is_raw, service_type, pickup_datetime, vendorid, total_amount::DECIMAL(18, 3) AS total FROM taxi_rows
    UNION ALL SELECT false, service_type, pickup_datetime, vendor_id, total_amount FROM fct_trips
)
GROUP BY ALL
