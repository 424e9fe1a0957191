-- The flagged partners with agreements or interventions running on 2025-01-01.
-- uses: source_partners
SELECT
    partner.schema_name,
    partner.id AS partner_id,
    partner.name,
    blocked,
    hidden,
    deleted_flag,
    total_ct_cy,
    count(DISTINCT agreement.id) FILTER (
        DATE '2025-01-01' BETWEEN agreement.start_date AND coalesce(agreement.end_date, 'infinity')
    ) AS running_agreements,
    count(work.id) FILTER (
        DATE '2025-01-01' BETWEEN work.start_date AND coalesce(work.end_date, 'infinity')
    ) AS running_interventions
FROM source_partners partner
JOIN src_agreement agreement
    ON agreement.schema_name = partner.schema_name AND agreement.partner_id = partner.id
LEFT JOIN src_intervention work ON work.schema_name = partner.schema_name AND work.agreement_id = agreement.id
WHERE blocked OR hidden OR deleted_flag
GROUP BY ALL
HAVING running_agreements > 0 OR running_interventions > 0
