-- The flattened agreements as of 2020-02-28, from each tenant's last run up to that day.
-- uses: extract_typed
-- uses: final_lines
WITH last_runs AS (
    SELECT schema_name, max(run_date) AS run_date FROM agreement_extract
    WHERE run_date <= DATE '2020-02-28'
    GROUP BY ALL
), lines AS (
    SELECT * FROM final_lines SEMI JOIN last_runs USING (schema_name, run_date)
)
SELECT
    typed.* EXCLUDE (line_id, bad_columns, accepted) RENAME (id AS agreement_id),
    partner_id,
    partner.partner_type AS partner_partner_type,
    partner.name AS partner_name,
    country_programme_id,
    agreement_type,
    agreement_number,
    attached_agreement,
    signed_by_id,
    signer.first_name AS signed_by_first_name,
    signer.last_name AS signed_by_last_name,
    signer.email AS signed_by_email,
    partner_manager_id,
    manager.title AS partner_manager_title,
    manager.first_name AS partner_manager_first_name,
    manager.last_name AS partner_manager_last_name,
    manager.email AS partner_manager_email,
    manager.phone AS partner_manager_phone,
    status
FROM lines
JOIN extract_typed typed USING (line_id)
LEFT JOIN src_partner partner ON partner.schema_name = lines.schema_name AND partner.id = partner_id
LEFT JOIN src_user signer ON signer.id = signed_by_id
LEFT JOIN src_staff manager ON manager.schema_name = lines.schema_name AND manager.id = partner_manager_id
WHERE accepted
