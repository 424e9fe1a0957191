-- Each intervention with its signatories, multiplied by its focal points, with no limits applied.
-- uses: intervention_terms
-- uses: intervention_org_signatories
-- uses: intervention_partner_signatories
-- uses: intervention_focal_pairs
SELECT
    terms.*,
    org.* EXCLUDE (schema_name, intervention_id, org_signatory_id),
    partner.* EXCLUDE (schema_name, intervention_id, partner_authorized_officer_signatory_id),
    pairs.* EXCLUDE (schema_name, intervention_id)
FROM intervention_terms terms
JOIN intervention_org_signatories org USING (schema_name, intervention_id)
JOIN intervention_partner_signatories partner USING (schema_name, intervention_id)
JOIN intervention_focal_pairs pairs USING (schema_name, intervention_id)
