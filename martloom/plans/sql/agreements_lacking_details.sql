-- The flattened agreements that have no details for one of their parties.
-- uses: mart_agreement
SELECT * FROM mart_agreement
WHERE partner_partner_type IS NULL AND partner_name IS NULL
    OR signed_by_first_name IS NULL AND signed_by_last_name IS NULL AND signed_by_email IS NULL
    OR partner_manager_title IS NULL AND partner_manager_first_name IS NULL
        AND partner_manager_last_name IS NULL AND partner_manager_email IS NULL
        AND partner_manager_phone IS NULL
