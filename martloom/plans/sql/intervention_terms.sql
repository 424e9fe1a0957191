-- Each intervention's own columns.
-- uses: source_interventions
SELECT * REPLACE (coalesce(metadata, 'null') AS metadata) FROM source_interventions
