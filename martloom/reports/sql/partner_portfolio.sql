-- One row per partner with its agreements, interventions and focal users.
-- uses: source_partners
SELECT
    partner.schema_name,
    partner.id AS partner_id,
    partner.name,
    count(DISTINCT agreement.id) AS agreements,
    min(agreement.start_date) AS first_start,
    max(agreement.end_date) AS last_end,
    count(DISTINCT work.id) AS interventions,
    count(DISTINCT link.user_id) AS focal_users
FROM source_partners partner
LEFT JOIN src_agreement agreement
    ON agreement.schema_name = partner.schema_name AND agreement.partner_id = partner.id
LEFT JOIN src_intervention work ON work.schema_name = partner.schema_name AND work.agreement_id = agreement.id
LEFT JOIN src_org_focal link ON link.schema_name = partner.schema_name AND link.intervention_id = work.id
GROUP BY ALL
