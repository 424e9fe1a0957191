-- Each tenant's runs, numbered, with their neighbours.
SELECT
    *,
    row_number() OVER tenant AS run_no,
    lag(run_date) OVER tenant AS previous_run,
    lead(run_date) OVER tenant AS next_run
FROM (SELECT DISTINCT schema_name, run_date FROM agreement_extract)
WINDOW tenant AS (PARTITION BY schema_name ORDER BY run_date)
