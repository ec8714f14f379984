-- Green trips of at most one mile in November 2025.
SELECT count(*) AS trip_count
FROM green_feed
WHERE date_trunc('month', lpep_pickup_datetime) = DATE '2025-11-01' AND trip_distance <= 1
