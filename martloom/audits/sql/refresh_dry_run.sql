-- What the daily loads would do to each tenant.
-- uses: qualifying_tenants
-- uses: stored_entities
SELECT
    mart,
    schema_name,
    CASE
        WHEN owner.source_rows > 0 THEN 'replace'
        WHEN owner.source_rows = 0 THEN 'empty'
        WHEN schema_name IN (SELECT schema_name FROM src_catalog) THEN 'keep_unqualified'
        ELSE 'keep_vanished'
    END AS action,
    coalesce(stored, 0) AS old_rows,
    coalesce(owner.source_rows, 0) AS source_rows,
    CASE WHEN owner.source_rows IS NULL THEN 0 ELSE coalesce(stored, 0) END AS rows_to_delete
FROM qualifying_tenants owner
FULL JOIN (SELECT mart, schema_name, count(*) AS stored FROM stored_entities GROUP BY ALL)
    USING (mart, schema_name)
