-- One row per intervention, role and person.
-- uses: source_interventions
WITH named (schema_name, intervention_id, role, person_id) AS (
    SELECT schema_name, intervention_id, 'org_signatory', org_signatory_id
    FROM source_interventions
    UNION
    SELECT schema_name, intervention_id, 'partner_signatory', partner_authorized_officer_signatory_id
    FROM source_interventions
    UNION
    SELECT schema_name, intervention_id, 'org_focal_point', user_id
    FROM source_interventions JOIN src_org_focal USING (schema_name, intervention_id)
    UNION
    SELECT schema_name, intervention_id, 'partner_focal_point', partnerstaffmember_id
    FROM source_interventions JOIN src_partner_focal USING (schema_name, intervention_id)
)
SELECT
    named.*,
    coalesce(src_user.id, staff.id) IS NOT NULL AS matched,
    staff.title,
    coalesce(src_user.first_name, staff.first_name) AS first_name,
    coalesce(src_user.last_name, staff.last_name) AS last_name,
    coalesce(src_user.email, staff.email) AS email,
    staff.phone
FROM named
LEFT JOIN src_user ON src_user.id = CASE WHEN role LIKE 'org%' THEN person_id END
LEFT JOIN src_staff staff
    ON staff.schema_name = named.schema_name AND staff.id = CASE WHEN role LIKE 'partner%' THEN person_id END
WHERE person_id IS NOT NULL
