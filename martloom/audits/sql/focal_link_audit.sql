-- Each tenant's focal links, sorted into incomplete, orphaned, unknown person and valid.
WITH links (side, schema_name, intervention_id, person_id, known) AS (
    SELECT 'org', link.*, src_user.id IS NOT NULL
    FROM src_org_focal link LEFT JOIN src_user ON src_user.id = user_id
    UNION ALL
    SELECT 'partner', link.*, staff.id IS NOT NULL
    FROM src_partner_focal link
    LEFT JOIN src_staff staff ON staff.schema_name = link.schema_name AND staff.id = partnerstaffmember_id
), classified AS (
    SELECT
        links.*,
        CASE
            WHEN intervention_id IS NULL OR person_id IS NULL THEN 'incomplete'
            WHEN root.id IS NULL THEN 'orphaned'
            WHEN NOT known THEN 'unknown'
            ELSE 'valid'
        END AS kind
    FROM links
    LEFT JOIN src_intervention root ON root.schema_name = links.schema_name AND root.id = intervention_id
)
SELECT
    side,
    schema_name,
    count(*) AS links,
    count(*) FILTER (kind = 'incomplete') AS incomplete_links,
    count(*) FILTER (kind = 'orphaned') AS orphaned_links,
    count(*) FILTER (kind = 'unknown') AS unknown_person_links,
    count(*) FILTER (kind = 'valid') AS valid_links,
    valid_links - count(DISTINCT (intervention_id, person_id)) FILTER (kind = 'valid') AS repeated_links
FROM classified
WHERE schema_name IN (SELECT schema_name FROM src_catalog WHERE table_name = 'intervention')
GROUP BY side, schema_name
