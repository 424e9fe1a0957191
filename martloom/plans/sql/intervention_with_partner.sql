-- Each intervention with its agreement and that agreement's partner.
-- uses: source_interventions
SELECT
    root.schema_name,
    intervention_id,
    number,
    title,
    root.status,
    agreement_id,
    agreement_number,
    agreement_type,
    agreement.status AS agreement_status,
    partner_id,
    partner.name AS partner_name,
    partner_type,
    vendor_number,
    rating
FROM source_interventions root
LEFT JOIN src_agreement agreement ON agreement.schema_name = root.schema_name AND agreement.id = agreement_id
LEFT JOIN src_partner partner ON partner.schema_name = root.schema_name AND partner.id = partner_id
