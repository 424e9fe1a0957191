-- The latest line of every agreement ever extracted.
-- uses: final_lines
SELECT *, min(run_date) OVER agreement AS first_run, count(*) OVER agreement AS runs_seen
FROM final_lines
WINDOW agreement AS (PARTITION BY schema_name, id)
QUALIFY run_date = max(run_date) OVER agreement
