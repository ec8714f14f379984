-- Every rule is tried on every page.
WITH rules (verdict, host, path) AS (
    VALUES
        ('allow', 'com', '/'),
        ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'),
        ('block', 'net', '/fr/')
),
parsed AS (
    SELECT
        page_id,
        translate(
            regexp_extract(ifnull(url, ''), '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(ifnull(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT
    parsed.*,
    rules.host || rules.path AS rule,
    CASE
        WHEN rules.verdict IS NOT NULL THEN rules.verdict
        WHEN regexp_matches(parsed.host, '(^|[^a-z])(ads|adult|bets?|casino|pills|poker|porn|spam|viagra|xxx)([^a-z]|$)')
            THEN 'block'
        ELSE 'allow'
    END AS verdict
FROM parsed
LEFT JOIN rules ON ends_with('.' || parsed.host, '.' || rules.host) AND starts_with(parsed.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
