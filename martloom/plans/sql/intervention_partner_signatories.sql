-- Each intervention with the staff member who signed it.
-- uses: source_interventions
SELECT
    root.schema_name,
    intervention_id,
    partner_authorized_officer_signatory_id,
    staff.title AS partner_signatory_title,
    first_name AS partner_signatory_first_name,
    last_name AS partner_signatory_last_name,
    email AS partner_signatory_email,
    phone AS partner_signatory_phone
FROM source_interventions root
LEFT JOIN src_staff staff
    ON staff.schema_name = root.schema_name AND staff.id = partner_authorized_officer_signatory_id
