-- The different green trips of October 2019; null if there are none.
SELECT nullif(count(DISTINCT (vendorid, lpep_pickup_datetime, pulocationid)), 0) AS total_trips
FROM green_tripdata
WHERE vendorid IS NOT NULL AND date_trunc('month', lpep_pickup_datetime) = DATE '2019-10-01'
