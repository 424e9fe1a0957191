-- The validity periods of each agreement's status, partner, manager and end date.
-- uses: extract_runs
-- uses: final_lines
WITH numbered AS (
    SELECT
        *,
        run_no - row_number() OVER (
            PARTITION BY schema_name, id, status, partner_id, partner_manager_id, end_date ORDER BY run_no
        ) AS stretch
    FROM final_lines JOIN extract_runs USING (schema_name, run_date)
), versions AS (
    SELECT
        schema_name, id, status, partner_id, partner_manager_id, end_date, stretch,
        min(run_date) AS valid_from,
        last(next_run ORDER BY run_no) AS valid_to
    FROM numbered
    GROUP BY ALL
)
SELECT
    schema_name,
    id AS agreement_id,
    row_number() OVER (PARTITION BY schema_name, id ORDER BY valid_from)::INT AS version_no,
    valid_from,
    valid_to,
    CASE WHEN present THEN 'changed' WHEN valid_to IS NOT NULL THEN 'removed' END AS closed_by,
    status,
    partner_id,
    partner_manager_id,
    end_date
FROM versions
LEFT JOIN (SELECT schema_name, id, run_date AS valid_to, true AS present FROM final_lines)
    USING (schema_name, id, valid_to)
