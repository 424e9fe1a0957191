-- The interventions of the tenants that own the intervention table.
SELECT * RENAME (id AS intervention_id) FROM src_intervention
WHERE schema_name IN (SELECT schema_name FROM src_catalog WHERE table_name = 'intervention')
