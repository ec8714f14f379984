-- Per raw taxi file, the rows with a wrong sign or a total that does not add up.
-- uses: taxi_rows
WITH per_file AS (
    SELECT
        source_table,
        file_month,
        count(*) AS row_count,
        count(*) FILTER (passenger_count <= 0) AS passengers_positive,
        count(*) FILTER (trip_distance < 0) AS distance_non_negative,
        count(*) FILTER (fare_amount < 0) AS fare_non_negative,
        count(*) FILTER (total_amount::DECIMAL(18, 3) != list_sum([
            0, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
            improvement_surcharge, congestion_surcharge, ehail_fee
        ]::DECIMAL(18, 3)[])) AS total_adds_up
    FROM taxi_rows
    GROUP BY ALL
)
SELECT
    source_table,
    file_month,
    name AS check_name,
    row_count,
    value AS failures,
    if(value = 0, 'pass', 'fail') AS status
FROM (UNPIVOT per_file ON passengers_positive, distance_non_negative, fare_non_negative, total_adds_up)
