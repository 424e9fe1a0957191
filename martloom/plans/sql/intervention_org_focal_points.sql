-- Each intervention once per org focal link, or once if it has none.
-- uses: source_interventions
SELECT
    schema_name,
    intervention_id,
    first_name AS org_focal_point_first_name,
    last_name AS org_focal_point_last_name,
    email AS org_focal_point_email
FROM source_interventions
LEFT JOIN src_org_focal USING (schema_name, intervention_id)
LEFT JOIN src_user ON src_user.id = user_id
