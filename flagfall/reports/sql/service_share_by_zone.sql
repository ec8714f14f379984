-- Pickups of the three services per zone and month.
-- uses: service_rows
SELECT
    pulocationid AS pickup_location_id,
    pickup_month,
    zone,
    count(*) FILTER (taxi_type = 'yellow') AS yellow_trips,
    count(*) FILTER (taxi_type = 'green') AS green_trips,
    count(*) FILTER (taxi_type = 'fhv') AS fhv_trips,
    count(*) FILTER (taxi_type = 'fhv') / count(*) AS fhv_share
FROM service_rows LEFT JOIN taxi_zone_lookup ON locationid = pulocationid
WHERE identified
GROUP BY ALL
