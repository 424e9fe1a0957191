-- The extract line that counts for each tenant, run and agreement.
SELECT * FROM agreement_extract
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY schema_name, run_date, id ORDER BY line_id DESC) = 1
