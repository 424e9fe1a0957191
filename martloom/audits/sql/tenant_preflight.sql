-- For every schema and mart: whether it qualifies, and which other tables it lacks.
WITH needs (mart, needed) AS (VALUES
    ('partner', []::VARCHAR[]),
    ('agreement', ['partner', 'staff']),
    ('intervention', ['org_focal', 'partner_focal', 'staff'])
), listed AS (
    SELECT schema_name, list(table_name) AS tables, unnest(['partner', 'agreement', 'intervention']) AS mart
    FROM src_catalog
    GROUP BY schema_name
)
SELECT
    schema_name,
    mart,
    list_contains(tables, mart) AS qualifies,
    [name FOR name IN needed IF NOT list_contains(tables, name)] AS missing_tables,
    list_contains(tables, mart) AND list_has_all(tables, needed) AS ready
FROM listed JOIN needs USING (mart)
