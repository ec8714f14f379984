-- The rows that monthly loads store: those whose fingerprint is in no older file.
-- uses: fingerprinted_rows
SELECT taxi_type, unique_row_id, filename, pickup_datetime, tip_amount, total_amount
FROM fingerprinted_rows
QUALIFY file_month = min(file_month) OVER (PARTITION BY taxi_type, unique_row_id)
