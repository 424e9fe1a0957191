-- Each intervention once per pair of focal links, with the two people's emails.
-- uses: source_interventions
SELECT
    root.schema_name,
    intervention_id,
    number,
    status,
    user_id,
    src_user.email AS org_focal_point_email,
    partnerstaffmember_id,
    staff.email AS partner_focal_point_email
FROM source_interventions root
LEFT JOIN src_org_focal USING (schema_name, intervention_id)
LEFT JOIN src_partner_focal USING (schema_name, intervention_id)
LEFT JOIN src_user ON src_user.id = user_id
LEFT JOIN src_staff staff ON staff.schema_name = root.schema_name AND staff.id = partnerstaffmember_id
