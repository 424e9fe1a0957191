-- Each intervention's metadata as JSON text.
-- uses: intervention_terms
SELECT schema_name, intervention_id, metadata FROM intervention_terms
