-- Each tenant's cash totals before and after rounding to cents.
-- uses: source_partners
WITH amounts AS (
    SELECT schema_name, column_name, amount, round(amount, 2) AS cents, abs(cents) < 10000000000 AS storable
    FROM source_partners UNPIVOT INCLUDE NULLS (amount FOR column_name IN (total_ct_cp, total_ct_cy))
)
SELECT
    schema_name,
    column_name,
    count(*) FILTER (amount IS NULL) AS null_rows,
    count(*) FILTER (NOT storable) AS overflow_rows,
    count(*) FILTER (storable) AS storable_rows,
    count(*) FILTER (storable AND cents != amount) AS rounded_rows,
    coalesce(sum(amount) FILTER (storable), 0) AS source_total,
    coalesce(sum(cents) FILTER (storable), 0) AS stored_total
FROM amounts
GROUP BY ALL
