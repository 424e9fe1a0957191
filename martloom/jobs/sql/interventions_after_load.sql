-- The intervention table after the daily load.
-- uses: fitting_interventions
SELECT * FROM wh_intervention
WHERE schema_name NOT IN (SELECT schema_name FROM src_catalog WHERE table_name = 'intervention')
UNION ALL BY NAME
SELECT * FROM fitting_interventions
