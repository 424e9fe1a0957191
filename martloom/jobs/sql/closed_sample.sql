-- Every tenth intervention of each tenant, and all rows that these refer to.
-- uses: source_interventions
WITH interventions AS (
    SELECT * FROM source_interventions
    QUALIFY row_number() OVER (PARTITION BY schema_name ORDER BY intervention_id) % 10 = 1
), agreements AS (
    SELECT * FROM src_agreement
    SEMI JOIN (SELECT schema_name, agreement_id AS id FROM interventions) USING (schema_name, id)
), staff_ids (schema_name, id) AS (
    SELECT schema_name, partner_manager_id FROM agreements
    UNION SELECT schema_name, partner_authorized_officer_signatory_id FROM interventions
    UNION SELECT schema_name, partnerstaffmember_id
    FROM interventions JOIN src_partner_focal USING (schema_name, intervention_id)
), user_ids (id) AS (
    SELECT signed_by_id FROM agreements
    UNION SELECT org_signatory_id FROM interventions
    UNION SELECT user_id FROM interventions JOIN src_org_focal USING (schema_name, intervention_id)
)
SELECT 'intervention' AS table_name, schema_name, intervention_id AS id FROM interventions
UNION ALL
SELECT 'agreement', schema_name, id FROM agreements
UNION ALL
SELECT 'partner', schema_name, id FROM src_partner
SEMI JOIN (SELECT schema_name, partner_id AS id FROM agreements) USING (schema_name, id)
UNION ALL
SELECT 'staff', schema_name, id FROM src_staff SEMI JOIN staff_ids USING (schema_name, id)
UNION ALL
SELECT 'user', 'public', id FROM src_user SEMI JOIN user_ids USING (id)
