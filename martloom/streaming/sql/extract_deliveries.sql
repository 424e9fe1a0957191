-- The deliveries, repeats, retries and late lines of each tenant's runs.
SELECT
    schema_name,
    run_date,
    count(*) AS deliveries,
    count(DISTINCT line_id) AS distinct_lines,
    count(DISTINCT line_id) FILTER (id IS NULL) AS null_id_lines,
    count(DISTINCT line_id) FILTER (timezone('UTC', received_at)::DATE > run_date) AS late_lines,
    count(DISTINCT id) AS agreements,
    distinct_lines - null_id_lines - agreements AS resent_lines,
    min(received_at) AS first_received,
    max(received_at) AS last_received
FROM agreement_extract
GROUP BY schema_name, run_date
