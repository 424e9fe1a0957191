-- The partners under the warehouse's column names, with no limits applied.
-- uses: source_partners
SELECT * REPLACE (coalesce(hact_values, 'null') AS hact_values) RENAME (id AS partner_organization_id)
FROM source_partners
