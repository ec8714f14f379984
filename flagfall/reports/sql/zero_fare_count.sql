-- Trips with a fare of zero in the yellow files of 2024.
SELECT count(*) FILTER (fare_amount = 0) AS trip_count FROM yellow_feed WHERE year(file_month) = 2024
