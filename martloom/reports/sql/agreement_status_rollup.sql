-- Agreements and their partners by tenant, type and status, with subtotals.
-- uses: source_agreements
SELECT
    (3 - grouping(schema_name) - grouping(agreement_type) - grouping(status))::INT AS depth,
    schema_name,
    agreement_type,
    status,
    count(*) AS agreements,
    count(*) FILTER (signed_by_org_date IS NOT NULL AND signed_by_partner_date IS NOT NULL) AS fully_signed,
    count(DISTINCT (schema_name, partner_id)) FILTER (partner_id IS NOT NULL) AS partners
FROM source_agreements
GROUP BY ROLLUP (schema_name, agreement_type, status)
HAVING count(*) > 0
