-- Each tenant's stored rows before and after the vanished tenants are deleted.
-- uses: stored_entities
SELECT
    mart,
    schema_name,
    schema_name NOT IN (SELECT schema_name FROM src_catalog) AS purged,
    rows_before,
    CASE WHEN schema_name IN (SELECT schema_name FROM src_catalog) THEN rows_before ELSE 0 END AS rows_after
FROM (SELECT mart, schema_name, count(*) AS rows_before FROM stored_entities GROUP BY ALL)
