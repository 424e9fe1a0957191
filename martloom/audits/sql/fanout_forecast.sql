-- How many rows each tenant's interventions multiply into.
-- uses: source_interventions
WITH widths AS (
    SELECT schema_name, intervention_id, org, partner, coalesce(org, 1) * coalesce(partner, 1) AS width
    FROM source_interventions
    LEFT JOIN (SELECT schema_name, intervention_id, count(*) AS org FROM src_org_focal GROUP BY ALL)
        USING (schema_name, intervention_id)
    LEFT JOIN (SELECT schema_name, intervention_id, count(*) AS partner FROM src_partner_focal GROUP BY ALL)
        USING (schema_name, intervention_id)
)
SELECT
    schema_name,
    count(*) AS interventions,
    sum(width)::BIGINT AS mart_rows,
    count(*) FILTER (org IS NULL AND partner IS NULL) AS without_links,
    count(*) FILTER ((org IS NULL) != (partner IS NULL)) AS one_sided,
    max(width) AS widest,
    first(intervention_id ORDER BY width DESC, intervention_id) AS widest_id,
    sum(width)::DOUBLE / count(*) AS blowup
FROM widths
GROUP BY schema_name
