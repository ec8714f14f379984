-- Every shingle of every document is looked up among those of the benchmark. A short item is one shorter shingle.
WITH worded AS (
    SELECT side, id, regexp_extract_all(lower(text), '[^[:space:][:punct:]\xA0«»¡¿\x{2000}-\x{206F}]+') AS words
    FROM (
        SELECT 'document' AS side, doc_id AS id, text FROM documents
        UNION ALL SELECT 'item', item_id, text FROM benchmark
    )
),
widths AS (SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE side = 'item' AND len(words) > 0),
shingles AS (
    SELECT DISTINCT
        side,
        id,
        unnest([array_to_string(words[i + 1:i + width], ' ') FOR i IN generate_series(0, len(words) - width)]) AS shingle
    FROM worded, widths
    WHERE len(words) >= width AND (side = 'document' OR width = least(len(words), 5))
),
items AS (SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE side = 'item')
SELECT
    shingles.id AS doc_id,
    items.id AS item_id,
    count(*) AS shared_shingles,
    size AS item_shingles,
    count(*) / size AS containment
FROM shingles JOIN items USING (shingle)
WHERE side = 'document'
GROUP BY shingles.id, items.id, size
HAVING 2 * count(*) >= size
