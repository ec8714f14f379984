-- The fingerprints that different combinations of the seven fields share.
-- uses: fingerprinted_rows
SELECT
    taxi_type,
    unique_row_id,
    count(DISTINCT (
        vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, fare_amount, trip_distance
    )) AS variant_count,
    count(*) AS row_count,
    count(DISTINCT file_month) AS file_count
FROM fingerprinted_rows
GROUP BY ALL
HAVING variant_count > 1
