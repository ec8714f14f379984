-- The routes with at least 0.15% of all located trips.
-- uses: service_rows
SELECT pulocationid, dolocationid, count(*) AS trips_estimate, (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM service_rows
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
GROUP BY 1, 2
QUALIFY trips_estimate >= 0.0015 * total_trips
