-- The agreements of the tenants that own the agreement table.
SELECT * FROM src_agreement
WHERE schema_name IN (SELECT schema_name FROM src_catalog WHERE table_name = 'agreement')
