-- The agreement table after four named tenants have been reloaded.
-- uses: fitting_agreements
WITH reloaded AS (
    SELECT schema_name FROM src_catalog
    WHERE table_name = 'agreement' AND schema_name IN ('vorava', '007', 'd''ormuth', 'no_such_tenant')
)
SELECT * FROM wh_agreement ANTI JOIN reloaded USING (schema_name)
UNION ALL BY NAME
SELECT * FROM fitting_agreements SEMI JOIN reloaded USING (schema_name)
