-- What each run added, removed and changed against its tenant's previous run.
-- uses: extract_runs
-- uses: final_lines
WITH today AS (
    SELECT schema_name, run_date, id, struct_pack(*COLUMNS(* EXCLUDE (line_id, run_date, received_at))) AS content
    FROM final_lines
), before AS (
    SELECT schema_name, next_run AS run_date, id, content
    FROM today JOIN extract_runs USING (schema_name, run_date)
), pairs AS (
    SELECT schema_name, run_date, today.content AS new, before.content AS old
    FROM today FULL JOIN before USING (schema_name, run_date, id)
)
SELECT
    schema_name,
    run_date,
    previous_run,
    count(new) AS agreements,
    count(new) FILTER (old IS NULL) AS added,
    count(old) FILTER (new IS NULL) AS removed,
    count(new) FILTER (old IS NOT NULL AND old IS DISTINCT FROM new) AS changed,
    count(new) FILTER (old IS NOT DISTINCT FROM new) AS unchanged
FROM extract_runs LEFT JOIN pairs USING (schema_name, run_date)
GROUP BY ALL
