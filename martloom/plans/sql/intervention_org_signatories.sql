-- Each intervention with the user who signed it.
-- uses: source_interventions
SELECT
    schema_name,
    intervention_id,
    org_signatory_id,
    first_name AS org_signatory_first_name,
    last_name AS org_signatory_last_name,
    email AS org_signatory_email
FROM source_interventions
LEFT JOIN src_user ON src_user.id = org_signatory_id
