-- The interventions running, started and ended in each month from 2019 to 2025.
-- uses: source_interventions
WITH months AS (
    SELECT range::DATE AS month_start FROM range(DATE '2019-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)
)
SELECT
    work.schema_name,
    month_start,
    count(*) AS running,
    count(*) FILTER (work.start_date >= month_start) AS started,
    count(*) FILTER (work.end_date <= last_day(month_start)) AS ended,
    count(DISTINCT partner_id) AS partners
FROM source_interventions work
JOIN months ON work.start_date <= last_day(month_start) AND coalesce(work.end_date, 'infinity') >= month_start
LEFT JOIN src_agreement agreement ON agreement.schema_name = work.schema_name AND agreement.id = agreement_id
WHERE work.end_date IS NULL OR work.end_date >= work.start_date
GROUP BY ALL
