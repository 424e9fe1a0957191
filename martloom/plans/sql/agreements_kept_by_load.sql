-- The stored agreements of the tenants that a load leaves alone.
SELECT * FROM wh_agreement
WHERE schema_name NOT IN (SELECT schema_name FROM src_catalog WHERE table_name = 'agreement')
