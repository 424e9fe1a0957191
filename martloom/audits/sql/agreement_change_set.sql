-- The agreements inserted, updated or deleted at the source since the last load.
-- uses: agreement_terms
WITH stored AS (
    SELECT * FROM wh_agreement
    WHERE schema_name IN (SELECT schema_name FROM src_catalog WHERE table_name = 'agreement')
), source_cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM agreement_terms)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (schema_name, agreement_id))))
), stored_cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM stored)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (schema_name, agreement_id))))
)
SELECT
    schema_name,
    agreement_id::BIGINT AS agreement_id,
    'update' AS change_type,
    list_sort(list(DISTINCT name)) AS changed_columns
FROM source_cells JOIN stored_cells USING (schema_name, agreement_id, name)
WHERE source_cells.value IS DISTINCT FROM stored_cells.value
GROUP BY ALL
UNION
SELECT schema_name, agreement_id, 'insert', []
FROM agreement_terms ANTI JOIN stored USING (schema_name, agreement_id)
UNION
SELECT schema_name, agreement_id, 'delete', []
FROM stored ANTI JOIN agreement_terms USING (schema_name, agreement_id)
