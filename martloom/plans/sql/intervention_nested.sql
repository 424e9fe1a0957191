-- One row per intervention, with its focal points as two sorted lists.
-- uses: source_interventions
WITH org AS (
    SELECT schema_name, intervention_id, list(
        struct_pack(id := user_id, first_name, last_name, email) ORDER BY user_id NULLS FIRST
    ) AS people
    FROM src_org_focal LEFT JOIN src_user ON src_user.id = user_id
    GROUP BY ALL
), partner AS (
    SELECT link.schema_name, intervention_id, list(
        struct_pack(id := partnerstaffmember_id, title, first_name, last_name, email, phone)
        ORDER BY partnerstaffmember_id NULLS FIRST
    ) AS people
    FROM src_partner_focal link
    LEFT JOIN src_staff staff ON staff.schema_name = link.schema_name AND staff.id = partnerstaffmember_id
    GROUP BY ALL
)
SELECT
    schema_name,
    intervention_id,
    number,
    title,
    status,
    coalesce(org.people, []) AS org_focal_points,
    coalesce(partner.people, []) AS partner_focal_points
FROM source_interventions
LEFT JOIN org USING (schema_name, intervention_id)
LEFT JOIN partner USING (schema_name, intervention_id)
