-- Each staff member once per intervention that they are focal point for.
SELECT
    staff.* RENAME (id AS staff_id),
    link.intervention_id,
    intervention.number AS intervention_number,
    intervention.title AS intervention_title,
    intervention.status AS intervention_status
FROM src_staff staff
LEFT JOIN src_partner_focal link
    ON link.schema_name = staff.schema_name AND link.partnerstaffmember_id = staff.id
LEFT JOIN src_intervention intervention
    ON intervention.schema_name = staff.schema_name AND intervention.id = link.intervention_id
WHERE staff.schema_name IN (SELECT schema_name FROM src_catalog WHERE table_name = 'staff')
