-- The tenants that each load takes, and their rows in its root table.
-- uses: source_entities
SELECT mart, schema_name, count(entity_id) AS source_rows
FROM (SELECT table_name AS mart, schema_name FROM src_catalog)
LEFT JOIN source_entities USING (mart, schema_name)
WHERE mart IN ('partner', 'agreement', 'intervention')
GROUP BY ALL
