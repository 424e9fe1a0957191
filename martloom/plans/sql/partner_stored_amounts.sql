-- Each partner's cash in whole cents, and the columns in which it is too large.
-- uses: mart_partner
WITH cents AS (
    SELECT schema_name, partner_organization_id, round(total_ct_cp, 2) AS cp, round(total_ct_cy, 2) AS cy
    FROM mart_partner
)
SELECT
    schema_name,
    partner_organization_id,
    CASE WHEN abs(cp) < 10000000000 THEN cp END::DECIMAL(12, 2) AS total_ct_cp,
    CASE WHEN abs(cy) < 10000000000 THEN cy END::DECIMAL(12, 2) AS total_ct_cy,
    CASE WHEN abs(cp) >= 10000000000 THEN ['total_ct_cp'] ELSE [] END
        || CASE WHEN abs(cy) >= 10000000000 THEN ['total_ct_cy'] ELSE [] END AS overflow
FROM cents
