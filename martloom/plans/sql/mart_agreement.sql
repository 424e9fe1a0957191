-- Each agreement with its partner, signer and manager, with no limits applied.
-- uses: source_agreements
SELECT
    agreement.schema_name,
    agreement.id AS agreement_id,
    created,
    modified,
    partner_id,
    partner.partner_type AS partner_partner_type,
    partner.name AS partner_name,
    country_programme_id,
    agreement_type,
    agreement_number,
    attached_agreement,
    start_date,
    end_date,
    signed_by_id,
    signed_by_org_date,
    signer.first_name AS signed_by_first_name,
    signer.last_name AS signed_by_last_name,
    signer.email AS signed_by_email,
    signed_by_partner_date,
    partner_manager_id,
    manager.title AS partner_manager_title,
    manager.first_name AS partner_manager_first_name,
    manager.last_name AS partner_manager_last_name,
    manager.email AS partner_manager_email,
    manager.phone AS partner_manager_phone,
    status
FROM source_agreements agreement
LEFT JOIN src_partner partner ON partner.schema_name = agreement.schema_name AND partner.id = partner_id
LEFT JOIN src_user signer ON signer.id = signed_by_id
LEFT JOIN src_staff manager ON manager.schema_name = agreement.schema_name AND manager.id = partner_manager_id
