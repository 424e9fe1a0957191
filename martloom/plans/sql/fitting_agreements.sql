-- The flattened agreements that fit the warehouse, as they are stored.
-- uses: mart_agreement
SELECT * REPLACE (
    left(schema_name, 50) AS schema_name,
    left(partner_partner_type, 50) AS partner_partner_type,
    left(partner_name, 255) AS partner_name,
    left(agreement_type, 10) AS agreement_type,
    left(agreement_number, 45) AS agreement_number,
    left(attached_agreement, 255) AS attached_agreement,
    left(signed_by_first_name, 30) AS signed_by_first_name,
    left(signed_by_last_name, 30) AS signed_by_last_name,
    left(signed_by_email, 254) AS signed_by_email,
    left(partner_manager_title, 64) AS partner_manager_title,
    left(partner_manager_first_name, 64) AS partner_manager_first_name,
    left(partner_manager_last_name, 64) AS partner_manager_last_name,
    left(partner_manager_email, 128) AS partner_manager_email,
    left(partner_manager_phone, 64) AS partner_manager_phone,
    left(status, 32) AS status
)
FROM mart_agreement fresh
WHERE greatest(
    length(rtrim(fresh.schema_name, ' ')) - 50,
    length(rtrim(fresh.partner_partner_type, ' ')) - 50,
    length(rtrim(fresh.partner_name, ' ')) - 255,
    length(rtrim(fresh.agreement_type, ' ')) - 10,
    length(rtrim(fresh.agreement_number, ' ')) - 45,
    length(rtrim(fresh.attached_agreement, ' ')) - 255,
    length(rtrim(fresh.signed_by_first_name, ' ')) - 30,
    length(rtrim(fresh.signed_by_last_name, ' ')) - 30,
    length(rtrim(fresh.signed_by_email, ' ')) - 254,
    length(rtrim(fresh.partner_manager_title, ' ')) - 64,
    length(rtrim(fresh.partner_manager_first_name, ' ')) - 64,
    length(rtrim(fresh.partner_manager_last_name, ' ')) - 64,
    length(rtrim(fresh.partner_manager_email, ' ')) - 128,
    length(rtrim(fresh.partner_manager_phone, ' ')) - 64,
    length(rtrim(fresh.status, ' ')) - 32
) <= 0
