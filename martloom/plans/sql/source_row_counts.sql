-- The number of rows of each source table in each tenant.
SELECT table_name, schema_name, count(*) AS row_count
FROM (
    SELECT 'user' AS table_name, 'public' AS schema_name FROM src_user
    UNION ALL SELECT 'staff', schema_name FROM src_staff
    UNION ALL SELECT 'partner', schema_name FROM src_partner
    UNION ALL SELECT 'agreement', schema_name FROM src_agreement
    UNION ALL SELECT 'intervention', schema_name FROM src_intervention
    UNION ALL SELECT 'org_focal', schema_name FROM src_org_focal
    UNION ALL SELECT 'partner_focal', schema_name FROM src_partner_focal
)
GROUP BY ALL
