-- Each agreement with its partner.
-- uses: mart_agreement
SELECT schema_name, agreement_id, partner_id, partner_partner_type, partner_name FROM mart_agreement
