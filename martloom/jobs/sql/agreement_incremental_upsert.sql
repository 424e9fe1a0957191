-- The agreement table after the rows edited since each tenant's last load have been merged in.
-- uses: fitting_agreements
WITH marks AS (
    SELECT schema_name, max(modified) AS mark FROM wh_agreement GROUP BY ALL
), picked AS (
    SELECT * EXCLUDE (mark) FROM fitting_agreements LEFT JOIN marks USING (schema_name)
    WHERE mark IS NULL OR modified IS NULL OR modified >= mark
)
SELECT * FROM wh_agreement ANTI JOIN picked USING (schema_name, agreement_id)
UNION ALL BY NAME
SELECT * FROM picked
