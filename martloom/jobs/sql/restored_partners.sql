-- The partner table after its dump has been restored.
SELECT * FROM wh_partner
