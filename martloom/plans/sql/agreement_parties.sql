-- Each agreement's ten looked-up details.
-- uses: agreement_partners
-- uses: agreement_signers
-- uses: agreement_managers
SELECT * EXCLUDE (partner_id, signed_by_id, partner_manager_id)
FROM agreement_partners
JOIN agreement_signers USING (schema_name, agreement_id)
JOIN agreement_managers USING (schema_name, agreement_id)
