-- Each dispatching base's monthly activity.
SELECT
    translate(trim(dispatching_base_num, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS base,
    date_trunc('month', pickup_datetime)::DATE AS pickup_month,
    count(*) AS trip_count,
    count(*) FILTER (sr_flag = 1) AS shared_trips,
    count(*) FILTER (pulocationid IS NULL) AS unlocated_trips,
    count(DISTINCT pickup_datetime::DATE) AS active_days,
    count(DISTINCT pulocationid) AS pickup_zones
FROM fhv_tripdata
WHERE base != ''
GROUP BY ALL
