-- The agreement table after fresh rows were added and none deleted.
-- uses: fitting_agreements
SELECT * FROM wh_agreement
UNION ALL BY NAME
SELECT * FROM fitting_agreements
