-- Each intervention once per pair of org and partner focal link.
-- uses: intervention_org_focal_points
-- uses: intervention_partner_focal_points
SELECT * FROM intervention_org_focal_points
JOIN intervention_partner_focal_points USING (schema_name, intervention_id)
