-- The agreements of each tenant's newest run.
-- uses: final_lines
SELECT * FROM final_lines
SEMI JOIN (SELECT schema_name, max(run_date) AS run_date FROM agreement_extract GROUP BY ALL)
    USING (schema_name, run_date)
