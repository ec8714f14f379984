-- The failures of the star schema's 33 checks.
-- uses: stg_green, stg_yellow, trips_enriched, fct_trips, dim_vendors, monthly_zone_revenue
WITH trips AS (
    SELECT 'trips_enriched' AS model, * FROM trips_enriched
    UNION ALL BY NAME SELECT 'fct_trips' AS model, * FROM fct_trips
),
staged AS (
    SELECT 'stg_green' AS model, * FROM stg_green UNION ALL BY NAME SELECT 'stg_yellow' AS model, * FROM stg_yellow
),
keys (model, column_name, members) AS (
    SELECT 'dim_zones', 'location_id', list(locationid::VARCHAR) FROM taxi_zone_lookup
    UNION ALL SELECT 'dim_vendors', 'vendor_id', list(vendor_id::VARCHAR) FROM dim_vendors
    UNION ALL SELECT 'payment_type_lookup', 'payment_type', list(payment_type::VARCHAR) FROM payment_type_lookup
    UNION ALL SELECT model, 'trip_id', list(trip_id) FROM trips GROUP BY model
),
nulls AS (
    SELECT model, count(*) - count(COLUMNS(['vendor_id', 'pickup_datetime'])) AS "\0" FROM staged GROUP BY model
    UNION ALL BY NAME
    SELECT model, count(*) - count(COLUMNS(['vendor_id', 'pickup_datetime', 'service_type', 'total_amount'])) AS "\0"
    FROM trips GROUP BY model
    UNION ALL BY NAME
    SELECT 'monthly_zone_revenue' AS model, count(*) - count(COLUMNS([
        'pickup_zone', 'revenue_month', 'service_type', 'revenue_monthly_total_amount', 'total_monthly_trips'
    ])) AS "\0"
    FROM monthly_zone_revenue
),
counts (model, check_name, column_name, failures) AS (
    SELECT model, 'not_null', name, value FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (model)))
    UNION ALL SELECT model, 'not_null', column_name, len(members) - list_count(members) FROM keys
    UNION ALL SELECT model, 'unique', column_name, (
        SELECT count(*) FROM (SELECT 1 FROM unnest(members) m (member) GROUP BY member HAVING count(member) > 1)
    ) FROM keys
    UNION ALL SELECT model, 'accepted_values', 'service_type', count(*) FILTER (service_type NOT IN ('Green', 'Yellow'))
    FROM (FROM trips UNION ALL BY NAME SELECT 'monthly_zone_revenue' AS model, service_type FROM monthly_zone_revenue)
    GROUP BY model
    UNION ALL SELECT 'fct_trips', 'relationships', 'pickup_location_id', count(pickup_location_id)
    FROM fct_trips ANTI JOIN taxi_zone_lookup ON locationid = pickup_location_id
    UNION ALL SELECT 'fct_trips', 'relationships', 'dropoff_location_id', count(dropoff_location_id)
    FROM fct_trips ANTI JOIN taxi_zone_lookup ON locationid = dropoff_location_id
    UNION ALL SELECT 'monthly_zone_revenue', 'unique_combination', 'pickup_zone,revenue_month,service_type', count(*)
    FROM (SELECT 1 FROM monthly_zone_revenue GROUP BY pickup_zone, revenue_month, service_type HAVING count(*) > 1)
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM counts
