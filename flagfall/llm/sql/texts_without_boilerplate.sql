-- Each line of each different text, beside the share of its source's texts that have it.
WITH texts AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY source) AS site_pages, row_number() OVER () AS page
    FROM (SELECT DISTINCT source, text FROM documents WHERE text IS NOT NULL)
),
lines AS (
    SELECT source, site_pages, page, unnest(split) AS line, generate_subscripts(split, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS split FROM texts)
),
counted AS (
    SELECT *, count(DISTINCT page) OVER (PARTITION BY source, content) AS pages
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines)
),
rewritten AS (
    SELECT
        page,
        ifnull(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS kept_text,
        count(*) FILTER (dropped) AS removed
    FROM (
        SELECT *, content != '' AND supported AND 100 * pages > site_pages AS dropped
        FROM (SELECT *, pages >= 5 OR (pages >= 2 AND 2 * pages > site_pages) AS supported FROM counted)
    )
    GROUP BY page
)
SELECT doc_id, d.source, kept_text AS text, ifnull(removed, 0) AS removed_lines
FROM documents d
LEFT JOIN texts ON d.source IS NOT DISTINCT FROM texts.source AND d.text = texts.text
LEFT JOIN rewritten USING (page)
