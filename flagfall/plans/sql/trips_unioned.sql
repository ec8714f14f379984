-- The staged trips of both taxi services.
-- uses: stg_green, stg_yellow
SELECT *, 'Green' AS service_type FROM stg_green
UNION ALL BY NAME
SELECT *, 'Yellow' AS service_type, 1 AS trip_type, 0::DECIMAL(18, 3) AS ehail_fee FROM stg_yellow
