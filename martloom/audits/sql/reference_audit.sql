-- The null, matched and dangling ids of each reference, per tenant.
-- uses: source_agreements
-- uses: source_interventions
WITH held (reference_name, schema_name, target, id) AS (
    SELECT 'agreement.partner_id', schema_name, 'partner', partner_id FROM source_agreements
    UNION ALL
    SELECT 'agreement.partner_manager_id', schema_name, 'staff', partner_manager_id FROM source_agreements
    UNION ALL
    SELECT 'agreement.signed_by_id', schema_name, 'user', signed_by_id FROM source_agreements
    UNION ALL
    SELECT 'intervention.agreement_id', schema_name, 'agreement', agreement_id FROM source_interventions
    UNION ALL
    SELECT 'intervention.org_signatory_id', schema_name, 'user', org_signatory_id FROM source_interventions
    UNION ALL
    SELECT
        'intervention.partner_authorized_officer_signatory_id',
        schema_name,
        'staff',
        partner_authorized_officer_signatory_id
    FROM source_interventions
), existing AS (
    SELECT target, id, list(schema_name) AS tenants
    FROM (
        SELECT 'partner' AS target, schema_name, id FROM src_partner
        UNION ALL SELECT 'staff', schema_name, id FROM src_staff
        UNION ALL SELECT 'agreement', schema_name, id FROM src_agreement
        UNION ALL SELECT 'user', 'public', id FROM src_user
    )
    GROUP BY ALL
), judged AS (
    SELECT *, tenants IS NOT NULL AND (target = 'user' OR list_contains(tenants, schema_name)) AS matched
    FROM held LEFT JOIN existing USING (target, id)
)
SELECT
    reference_name,
    schema_name,
    count(*) AS total_rows,
    count(*) FILTER (id IS NULL) AS null_rows,
    count(*) FILTER (matched) AS matched_rows,
    count(id) FILTER (NOT matched) AS dangling_rows,
    count(DISTINCT id) FILTER (NOT matched) AS dangling_ids,
    count(tenants) FILTER (NOT matched) AS other_tenant_rows
FROM judged
GROUP BY ALL
