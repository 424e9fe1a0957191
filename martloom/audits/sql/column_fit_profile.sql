-- Each length-limited plain text column measured against the fresh rows.
-- uses: mart_partner
-- uses: mart_agreement
-- uses: mart_intervention
-- uses: length_limits
WITH cells AS (
    SELECT 'partner' AS mart, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM mart_partner)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'agreement', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM mart_agreement)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'intervention', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM mart_intervention)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT
    mart,
    column_name,
    max_length,
    max(length(value))::INT AS longest,
    count(cells.mart) - count(value) AS null_rows,
    count(*) FILTER (length(value) > max_length AND length(rtrim(value, ' ')) <= max_length) AS cut_rows,
    count(*) FILTER (length(rtrim(value, ' ')) > max_length) AS too_long_rows
FROM length_limits LEFT JOIN cells USING (mart, column_name)
GROUP BY ALL
