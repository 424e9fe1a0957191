-- Each partner's warehouse key, name and vendor number.
-- uses: mart_partner
SELECT schema_name, partner_organization_id, name, vendor_number FROM mart_partner
