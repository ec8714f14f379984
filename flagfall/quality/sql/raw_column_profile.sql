-- Rows, nulls, different values and range of every raw column.
WITH cells AS (
    SELECT 'yellow_tripdata' AS source_table, name, unnest(value)
    FROM (UNPIVOT (
        SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS "\0" FROM yellow_tripdata
    ) ON COLUMNS(*))
    UNION ALL SELECT 'green_tripdata', name, unnest(value)
    FROM (UNPIVOT (
        SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS "\0" FROM green_tripdata
    ) ON COLUMNS(*))
    UNION ALL SELECT 'fhv_tripdata', name, unnest(value)
    FROM (UNPIVOT (
        SELECT {kind: typeof(COLUMNS(*)), text: COLUMNS(*)::VARCHAR} AS "\0" FROM fhv_tripdata
    ) ON COLUMNS(*))
),
typed AS (
    SELECT
        *,
        CASE WHEN kind IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN text::DOUBLE + 0 END AS number,
        CASE WHEN kind IN ('DATE', 'TIMESTAMP') THEN text::TIMESTAMP END AS moment
    FROM cells
)
SELECT
    source_table,
    name AS column_name,
    count(*) AS row_count,
    count(*) - count(text) AS null_count,
    count(DISTINCT if(number = 0, '0', text)) AS distinct_count,
    min(number) AS min_number,
    max(number) AS max_number,
    min(moment) AS min_time,
    max(moment) AS max_time
FROM typed
GROUP BY ALL
