-- The stored intervention rows folded to one row per intervention.
SELECT
    schema_name,
    intervention_id,
    count(*) AS stored_rows,
    count(DISTINCT stored) AS distinct_rows,
    max(modified) AS modified,
    list_sort(list_distinct(list(org_focal_point_email))) AS org_focal_emails,
    list_sort(list_distinct(list(partner_focal_point_email))) AS partner_focal_emails
FROM wh_intervention stored
GROUP BY schema_name, intervention_id
