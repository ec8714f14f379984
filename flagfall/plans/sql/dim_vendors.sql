-- The vendors of the fact table, with their names.
-- uses: fct_trips
SELECT DISTINCT vendor_id, vendor_name
FROM fct_trips
LEFT JOIN (
    VALUES (1, 'Creative Mobile Technologies'), (2, 'VeriFone Inc.'), (4, 'Unknown/Other')
) names (vendor_id, vendor_name) USING (vendor_id)
