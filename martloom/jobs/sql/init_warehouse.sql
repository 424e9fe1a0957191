-- The columns of the three tables, with each table's rows before and after setup.
-- uses: length_limits
-- uses: stored_entities
WITH described AS (
    SELECT 'partner' AS mart, 'partner_organization_id' AS id_column, * FROM (DESCRIBE wh_partner)
    UNION ALL SELECT 'agreement', 'agreement_id', * FROM (DESCRIBE wh_agreement)
    UNION ALL SELECT 'intervention', 'intervention_id', * FROM (DESCRIBE wh_intervention)
)
SELECT
    mart,
    column_name,
    CASE
        WHEN column_type = 'VARCHAR' THEN 'string'
        WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp'
        ELSE lower(column_type)
    END AS data_type,
    CASE WHEN column_name = 'hact_values' THEN 500 ELSE max_length END AS max_length,
    column_name IN ('schema_name', id_column) AS required,
    (SELECT count(*) FROM stored_entities WHERE stored_entities.mart = described.mart) AS rows_before,
    0::BIGINT AS rows_after
FROM described LEFT JOIN length_limits USING (mart, column_name)
