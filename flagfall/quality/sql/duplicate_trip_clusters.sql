-- Groups of raw rows with one start that equal vendors or equal endings connect.
-- uses: taxi_rows
WITH RECURSIVE taken AS (
    SELECT
        *,
        (taxi_type, pickup_datetime, pulocationid) AS start,
        (dropoff_datetime, dolocationid, fare_amount) AS ending
    FROM taxi_rows
    WHERE vendorid IS NOT NULL AND pickup_datetime IS NOT NULL AND pulocationid IS NOT NULL
),
links AS (
    SELECT DISTINCT a.start, a.vendorid, b.vendorid AS other
    FROM taken a JOIN taken b ON a.start = b.start AND a.ending IS NOT DISTINCT FROM b.ending
),
reachable AS (
    FROM links
    UNION
    SELECT r.start, r.vendorid, l.other FROM reachable r JOIN links l ON l.start = r.start AND l.vendorid = r.other
)
SELECT
    taxi_type,
    pickup_datetime,
    pulocationid,
    least_vendor,
    count(*) AS row_count,
    count(DISTINCT vendorid) AS vendor_count,
    count(DISTINCT file_month) AS file_count,
    min(dropoff_datetime) AS first_dropoff
FROM taken
JOIN (SELECT start, vendorid, min(other) AS least_vendor FROM reachable GROUP BY ALL) USING (start, vendorid)
GROUP BY ALL
HAVING count(*) > 1
