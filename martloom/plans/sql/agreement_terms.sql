-- Each agreement's own columns.
-- uses: source_agreements
SELECT * RENAME (id AS agreement_id) FROM source_agreements
