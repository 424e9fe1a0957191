-- Each partner's four flags.
-- uses: mart_partner
SELECT schema_name, partner_organization_id, vision_synced, blocked, hidden, deleted_flag FROM mart_partner
