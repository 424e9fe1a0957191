-- Each intervention once per partner focal link, or once if it has none.
-- uses: source_interventions
SELECT
    root.schema_name,
    intervention_id,
    staff.title AS partner_focal_point_title,
    first_name AS partner_focal_point_first_name,
    last_name AS partner_focal_point_last_name,
    email AS partner_focal_point_email,
    phone AS partner_focal_point_phone
FROM source_interventions root
LEFT JOIN src_partner_focal USING (schema_name, intervention_id)
LEFT JOIN src_staff staff ON staff.schema_name = root.schema_name AND staff.id = partnerstaffmember_id
