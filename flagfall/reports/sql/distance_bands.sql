-- The green trips of October 2019 in five bands of distance.
SELECT band, (
    SELECT count(*) FROM green_tripdata
    WHERE date_trunc('month', lpep_pickup_datetime) = DATE '2019-10-01'
        AND trip_distance > low AND trip_distance <= high
) AS trip_count
FROM (
    VALUES ('up_to_1', '-inf'::DOUBLE, 1), ('1_to_3', 1, 3), ('3_to_7', 3, 7), ('7_to_10', 7, 10),
        ('over_10', 10, 'inf'::DOUBLE)
) bands (band, low, high)
