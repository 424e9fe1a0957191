-- Each tenant's intervention columns compared with the expected ones.
WITH layouts AS (
    SELECT
        schema_name,
        [name FOR name IN column_names IF name IS NOT NULL] AS layout,
        [
            'id', 'created', 'modified', 'document_type', 'number', 'title', 'status',
            'start_date', 'end_date', 'submission_date', 'submission_date_prc', 'review_date_prc',
            'prc_review_document', 'signed_by_org_date', 'signed_by_partner_date', 'population_focus',
            'agreement_id', 'partner_authorized_officer_signatory_id', 'org_signatory_id',
            'signed_pd_document', 'country_programme_id', 'contingency_pd', 'metadata'
        ] AS expected
    FROM src_catalog
    WHERE table_name = 'intervention'
), compared AS (
    SELECT
        schema_name,
        layout = expected AS same,
        [name FOR name IN expected IF NOT list_contains(layout, name)] AS missing_columns,
        list_sort(list_distinct([name FOR name IN layout IF NOT list_contains(expected, name)]))
            AS extra_columns
    FROM layouts
)
SELECT
    schema_name,
    CASE
        WHEN len(missing_columns) > 0 THEN 'missing'
        WHEN len(extra_columns) > 0 THEN 'extra'
        WHEN NOT same THEN 'reordered'
        ELSE 'ok'
    END AS verdict,
    missing_columns,
    extra_columns,
    (SELECT count(*) FROM src_intervention t WHERE t.schema_name = compared.schema_name AND NOT same)
        AS rows_affected
FROM compared
