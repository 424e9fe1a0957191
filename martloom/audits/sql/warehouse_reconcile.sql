-- The missing, surplus and outdated entities of each mart and qualifying tenant.
-- uses: qualifying_tenants
-- uses: stored_entities
WITH source AS (
    SELECT 'partner' AS mart, schema_name, id, NULL::TIMESTAMPTZ AS modified FROM src_partner
    UNION ALL SELECT 'agreement', schema_name, id, modified FROM src_agreement
    UNION ALL SELECT 'intervention', schema_name, id, modified FROM src_intervention
), counted AS (
    SELECT
        mart,
        schema_name,
        count(DISTINCT source.id) AS source_ids,
        count(stored.id) AS warehouse_rows,
        count(DISTINCT stored.id) AS warehouse_ids,
        count(source.id) FILTER (stored.id IS NULL) AS missing_ids,
        count(DISTINCT stored.id) FILTER (source.id IS NULL) AS surplus_ids,
        count(DISTINCT source.id) FILTER (
            stored.id IS NOT NULL AND source.modified IS DISTINCT FROM stored.modified
        ) AS outdated_ids
    FROM source FULL JOIN stored_entities stored USING (mart, schema_name, id)
    GROUP BY ALL
)
SELECT * FROM counted SEMI JOIN qualifying_tenants USING (mart, schema_name)
