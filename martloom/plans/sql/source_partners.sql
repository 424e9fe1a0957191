-- The partners of the tenants that own the partner table.
SELECT * FROM src_partner
WHERE schema_name IN (SELECT schema_name FROM src_catalog WHERE table_name = 'partner')
