-- The number of staged for-hire trips.
SELECT count(dispatching_base_num) AS trip_count FROM fhv_tripdata
