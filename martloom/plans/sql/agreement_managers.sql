-- Each agreement with its partner's manager.
-- uses: mart_agreement
SELECT schema_name, agreement_id, COLUMNS('^partner_manager_') FROM mart_agreement
