-- The values of code columns that are not documented.
-- uses: service_rows
SELECT
    source_table,
    name AS column_name,
    value AS bad_value,
    count(*) AS row_count,
    min(file_month) AS first_file,
    max(file_month) AS last_file
FROM (
    UNPIVOT (
        SELECT source_table, file_month,
            COLUMNS(['vendorid', 'ratecodeid', 'payment_type', 'store_and_fwd_flag', 'trip_type', 'sr_flag'])::VARCHAR
        FROM service_rows
    ) ON COLUMNS(* EXCLUDE (source_table, file_month))
)
WHERE NOT list_contains(CASE name
    WHEN 'vendorid' THEN ['1', '2', '4']
    WHEN 'store_and_fwd_flag' THEN ['Y', 'N']
    WHEN 'trip_type' THEN ['1', '2']
    WHEN 'sr_flag' THEN ['1']
    ELSE ['1', '2', '3', '4', '5', '6']
END, value)
GROUP BY ALL
