-- The fact keys that several raw rows share.
-- uses: taxi_rows
SELECT
    service_type,
    vendorid AS vendor_id,
    pickup_datetime,
    pulocationid AS pickup_location_id,
    count(*) AS row_count,
    count(DISTINCT content) AS version_count,
    count(DISTINCT file_month) AS file_count,
    min(dropoff_datetime) AS first_dropoff,
    max(dropoff_datetime) AS last_dropoff
FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (file_month))) AS content FROM taxi_rows WHERE vendorid IS NOT NULL)
GROUP BY ALL
HAVING count(*) > 1
