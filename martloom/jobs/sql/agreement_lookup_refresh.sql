-- The agreement table after its looked-up columns have been set anew.
WITH judged AS (
    SELECT
        stored.*,
        partner,
        signer,
        manager,
        stored.schema_name IN (SELECT schema_name FROM src_catalog WHERE table_name = 'agreement')
            AND greatest(
                0,
                length(rtrim(partner.partner_type, ' ')) - 50,
                length(rtrim(partner.name, ' ')) - 255,
                length(rtrim(signer.first_name, ' ')) - 30,
                length(rtrim(signer.last_name, ' ')) - 30,
                length(rtrim(signer.email, ' ')) - 254,
                length(rtrim(manager.title, ' ')) - 64,
                length(rtrim(manager.first_name, ' ')) - 64,
                length(rtrim(manager.last_name, ' ')) - 64,
                length(rtrim(manager.email, ' ')) - 128,
                length(rtrim(manager.phone, ' ')) - 64
            ) = 0 AS refreshed
    FROM wh_agreement stored
    LEFT JOIN src_partner partner ON partner.schema_name = stored.schema_name AND partner.id = partner_id
    LEFT JOIN src_user signer ON signer.id = signed_by_id
    LEFT JOIN src_staff manager ON manager.schema_name = stored.schema_name AND manager.id = partner_manager_id
)
SELECT * EXCLUDE (partner, signer, manager, refreshed) FROM judged WHERE NOT refreshed
UNION ALL
SELECT * EXCLUDE (partner, signer, manager, refreshed) REPLACE (
    left(partner.partner_type, 50) AS partner_partner_type,
    left(partner.name, 255) AS partner_name,
    left(signer.first_name, 30) AS signed_by_first_name,
    left(signer.last_name, 30) AS signed_by_last_name,
    left(signer.email, 254) AS signed_by_email,
    left(manager.title, 64) AS partner_manager_title,
    left(manager.first_name, 64) AS partner_manager_first_name,
    left(manager.last_name, 64) AS partner_manager_last_name,
    left(manager.email, 128) AS partner_manager_email,
    left(manager.phone, 64) AS partner_manager_phone
) FROM judged WHERE refreshed
