-- Where the best-tipped November green trip from East Harlem North ended.
WITH best AS (
    SELECT dolocationid AS locationid, tip_amount
    FROM green_feed SEMI JOIN taxi_zone_lookup ON locationid = pulocationid AND zone = 'East Harlem North'
    WHERE month(lpep_pickup_datetime) = 11 AND tip_amount IS NOT NULL
    QUALIFY row_number() OVER (ORDER BY tip_amount DESC, dolocationid) = 1
)
SELECT zone, tip_amount FROM best JOIN taxi_zone_lookup USING (locationid)
