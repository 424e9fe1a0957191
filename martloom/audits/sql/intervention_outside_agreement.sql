-- The interventions that start before or end after their agreement.
-- uses: source_interventions
SELECT
    root.schema_name,
    intervention_id,
    agreement_id,
    partner_id,
    greatest(coalesce(agreement.start_date - root.start_date, 0), 0)::INT AS days_early,
    greatest(coalesce(root.end_date - agreement.end_date, 0), 0)::INT AS days_late
FROM source_interventions root
JOIN src_agreement agreement ON agreement.schema_name = root.schema_name AND agreement.id = agreement_id
WHERE days_early > 0 OR days_late > 0
