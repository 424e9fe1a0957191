-- Each agreement with its signer.
-- uses: mart_agreement
SELECT schema_name, agreement_id, COLUMNS('^signed_by_(id|.*name|email)$') FROM mart_agreement
