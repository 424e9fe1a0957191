-- Every schema with its number of tables and entities.
SELECT
    *,
    (SELECT count(*) FROM src_partner t WHERE t.schema_name = listed.schema_name) AS partners,
    (SELECT count(*) FROM src_agreement t WHERE t.schema_name = listed.schema_name) AS agreements,
    (SELECT count(*) FROM src_intervention t WHERE t.schema_name = listed.schema_name) AS interventions
FROM (SELECT schema_name, count(*) AS tables FROM src_catalog GROUP BY ALL) listed
