-- The ends of fact trips whose location id is not in the zone lookup.
-- uses: fct_trips
SELECT trip_id, zone_role, location_id, service_type, pickup_datetime, total_amount
FROM (
    SELECT *, 'pickup' AS zone_role, pickup_location_id AS location_id FROM fct_trips
    UNION ALL SELECT *, 'dropoff', dropoff_location_id FROM fct_trips
)
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT locationid FROM taxi_zone_lookup)
