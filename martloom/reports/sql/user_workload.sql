-- What each shared user signs and looks after.
-- uses: source_agreements
-- uses: source_interventions
WITH duties (user_id, kind, schema_name, entity_id, status) AS (
    SELECT signed_by_id, 'agreement', schema_name, id, status FROM source_agreements
    UNION
    SELECT org_signatory_id, 'intervention', schema_name, intervention_id, status FROM source_interventions
    UNION
    SELECT user_id, 'focal', schema_name, intervention_id, status
    FROM source_interventions JOIN src_org_focal USING (schema_name, intervention_id)
)
SELECT
    src_user.id AS user_id,
    email,
    count(*) FILTER (kind = 'agreement') AS signed_agreements,
    count(*) FILTER (kind = 'intervention') AS signed_interventions,
    count(*) FILTER (kind = 'focal') AS focal_interventions,
    count(*) FILTER (kind = 'focal' AND status = 'active') AS active_focal_interventions,
    count(DISTINCT schema_name) AS tenants
FROM src_user LEFT JOIN duties ON duties.user_id = src_user.id
GROUP BY ALL
