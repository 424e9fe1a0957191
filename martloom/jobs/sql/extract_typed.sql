-- Each delivered line once, with its dates and instants typed and its faults listed.
WITH lines AS (
    SELECT DISTINCT * FROM agreement_extract
), cells AS (
    SELECT
        line_id,
        column_name,
        value,
        regexp_extract(
            value,
            '^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                || '(?:([+-])([01]\d|2[0-3]):([0-5]\d))?$',
            ['clock', 'sign', 'hours', 'minutes']
        ) AS parts
    FROM lines UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        created, modified, start_date, end_date, signed_by_org_date, signed_by_partner_date
    ))
), typed AS (
    SELECT
        line_id,
        column_name,
        value,
        CASE WHEN column_name LIKE '%date' AND value NOT LIKE '0000%'
            AND regexp_full_match(value, '\d{4}-\d\d-\d\d') THEN TRY_CAST(value AS DATE)
        END AS day,
        CASE WHEN column_name NOT LIKE '%date' AND value NOT LIKE '0000%' THEN timezone(
            'UTC',
            TRY_CAST(parts.clock AS TIMESTAMP)
                - to_hours(coalesce(TRY_CAST(parts.sign || parts.hours AS INT), 0))
                - to_minutes(coalesce(TRY_CAST(parts.sign || parts.minutes AS INT), 0))
        ) END AS instant
    FROM cells
), per_line AS (
    SELECT
        line_id,
        max(instant) FILTER (column_name = 'created') AS created,
        max(instant) FILTER (column_name = 'modified') AS modified,
        max(day) FILTER (column_name = 'start_date') AS start_date,
        max(day) FILTER (column_name = 'end_date') AS end_date,
        max(day) FILTER (column_name = 'signed_by_org_date') AS signed_by_org_date,
        max(day) FILTER (column_name = 'signed_by_partner_date') AS signed_by_partner_date,
        coalesce(list(column_name) FILTER (value IS NOT NULL AND day IS NULL AND instant IS NULL), []) AS bad
    FROM typed
    GROUP BY line_id
)
SELECT
    line_id,
    schema_name,
    run_date,
    id,
    per_line.* EXCLUDE (line_id, bad),
    list_sort(CASE WHEN id IS NULL THEN list_append(bad, 'id') ELSE bad END) AS bad_columns,
    id IS NOT NULL AND len(bad) = 0 AS accepted
FROM lines JOIN per_line USING (line_id)
