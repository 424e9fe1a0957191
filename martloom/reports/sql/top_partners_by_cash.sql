-- Each tenant's ten largest partners by this year's cash.
-- uses: source_partners
SELECT
    schema_name,
    row_number() OVER (PARTITION BY schema_name ORDER BY cash DESC, id)::INT AS cash_rank,
    id AS partner_id,
    name,
    rating,
    cash::DECIMAL(12, 2) AS cash,
    cash::DOUBLE / (sum(cash) OVER (PARTITION BY schema_name))::DOUBLE AS cash_share
FROM (SELECT *, round(total_ct_cy, 2) AS cash FROM source_partners)
WHERE cash > 0 AND cash < 10000000000
QUALIFY cash_rank <= 10
