-- Every entity that the daily loads take.
-- uses: source_partners
-- uses: source_agreements
-- uses: source_interventions
SELECT schema_name, 'partner' AS mart, id AS entity_id FROM source_partners
UNION ALL SELECT schema_name, 'agreement', id FROM source_agreements
UNION ALL SELECT schema_name, 'intervention', intervention_id FROM source_interventions
