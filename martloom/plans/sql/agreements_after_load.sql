-- The agreement table after the daily load.
-- uses: agreements_kept_by_load
-- uses: fitting_agreements
SELECT * FROM agreements_kept_by_load
UNION ALL BY NAME
SELECT * FROM fitting_agreements
