-- The raw rows of the taxi and for-hire services under common names.
-- uses: taxi_rows
SELECT *, vendorid IS NOT NULL AS identified FROM taxi_rows
UNION ALL BY NAME
SELECT
    *,
    'fhv' AS taxi_type,
    'fhv_tripdata' AS source_table,
    date_trunc('month', pickup_datetime)::DATE AS pickup_month,
    dispatching_base_num IS NOT NULL AS identified
FROM fhv_tripdata
