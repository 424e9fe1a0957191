-- The email addresses in an intervention's four roles.
-- uses: mart_intervention
SELECT schema_name, intervention_id, COLUMNS('_email$') FROM mart_intervention
