-- The entity and edit time of every row in the warehouse.
SELECT 'partner' AS mart, schema_name, partner_organization_id AS id, NULL::TIMESTAMPTZ AS modified
FROM wh_partner
UNION ALL SELECT 'agreement', schema_name, agreement_id, modified FROM wh_agreement
UNION ALL SELECT 'intervention', schema_name, intervention_id, modified FROM wh_intervention
