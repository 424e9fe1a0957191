-- Each agreement's dates and instants, next to the text that they travel as.
-- uses: source_agreements
SELECT
    schema_name,
    id AS agreement_id,
    replace(strftime(timezone('UTC', COLUMNS('^(created|modified)$')), '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
        || '+00:00' AS '\1_text',
    strftime(COLUMNS('^(.*_date)$'), '%Y-%m-%d') AS '\1_text',
    created,
    modified,
    COLUMNS('_date$')
FROM source_agreements
