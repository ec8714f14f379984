-- Per file of three generations, the rows that fill the columns which only some generations have.
SELECT
    file_month,
    count(*) AS row_count,
    count(airport_fee) AS airport_fee_rows,
    count(ehail_fee) AS ehail_fee_rows,
    count(trip_type) AS trip_type_rows,
    sum(airport_fee::DECIMAL(18, 3))::DECIMAL(28, 3) AS airport_fees,
    sum(total_amount::DECIMAL(18, 3))::DECIMAL(28, 3) AS total_revenue
FROM (FROM yellow_tripdata UNION ALL BY NAME FROM yellow_feed UNION ALL BY NAME FROM green_feed)
GROUP BY ALL
