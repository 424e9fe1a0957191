-- The flattened intervention rows that fit the warehouse, as they are stored.
-- uses: mart_intervention
SELECT * REPLACE (
    left(schema_name, 50) AS schema_name,
    left(document_type, 255) AS document_type,
    left(number, 64) AS number,
    left(title, 256) AS title,
    left(status, 32) AS status,
    left(prc_review_document, 1024) AS prc_review_document,
    left(population_focus, 130) AS population_focus,
    left(signed_pd_document, 1024) AS signed_pd_document,
    left(org_signatory_first_name, 30) AS org_signatory_first_name,
    left(org_signatory_last_name, 30) AS org_signatory_last_name,
    left(org_signatory_email, 254) AS org_signatory_email,
    left(partner_signatory_title, 64) AS partner_signatory_title,
    left(partner_signatory_first_name, 64) AS partner_signatory_first_name,
    left(partner_signatory_last_name, 64) AS partner_signatory_last_name,
    left(partner_signatory_email, 128) AS partner_signatory_email,
    left(partner_signatory_phone, 64) AS partner_signatory_phone,
    left(org_focal_point_first_name, 30) AS org_focal_point_first_name,
    left(org_focal_point_last_name, 30) AS org_focal_point_last_name,
    left(org_focal_point_email, 254) AS org_focal_point_email,
    left(partner_focal_point_title, 64) AS partner_focal_point_title,
    left(partner_focal_point_first_name, 64) AS partner_focal_point_first_name,
    left(partner_focal_point_last_name, 64) AS partner_focal_point_last_name,
    left(partner_focal_point_email, 128) AS partner_focal_point_email,
    left(partner_focal_point_phone, 64) AS partner_focal_point_phone
)
FROM mart_intervention fresh
-- DuckDB also lets NaN, Infinity and trailing commas pass, which RFC 8259 doesn't.
WHERE json_valid(metadata)
    AND NOT regexp_matches(regexp_replace(metadata, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
    AND greatest(
        length(rtrim(fresh.schema_name, ' ')) - 50,
        length(rtrim(fresh.document_type, ' ')) - 255,
        length(rtrim(fresh.number, ' ')) - 64,
        length(rtrim(fresh.title, ' ')) - 256,
        length(rtrim(fresh.status, ' ')) - 32,
        length(rtrim(fresh.prc_review_document, ' ')) - 1024,
        length(rtrim(fresh.population_focus, ' ')) - 130,
        length(rtrim(fresh.signed_pd_document, ' ')) - 1024,
        length(rtrim(fresh.org_signatory_first_name, ' ')) - 30,
        length(rtrim(fresh.org_signatory_last_name, ' ')) - 30,
        length(rtrim(fresh.org_signatory_email, ' ')) - 254,
        length(rtrim(fresh.partner_signatory_title, ' ')) - 64,
        length(rtrim(fresh.partner_signatory_first_name, ' ')) - 64,
        length(rtrim(fresh.partner_signatory_last_name, ' ')) - 64,
        length(rtrim(fresh.partner_signatory_email, ' ')) - 128,
        length(rtrim(fresh.partner_signatory_phone, ' ')) - 64,
        length(rtrim(fresh.org_focal_point_first_name, ' ')) - 30,
        length(rtrim(fresh.org_focal_point_last_name, ' ')) - 30,
        length(rtrim(fresh.org_focal_point_email, ' ')) - 254,
        length(rtrim(fresh.partner_focal_point_title, ' ')) - 64,
        length(rtrim(fresh.partner_focal_point_first_name, ' ')) - 64,
        length(rtrim(fresh.partner_focal_point_last_name, ' ')) - 64,
        length(rtrim(fresh.partner_focal_point_email, ' ')) - 128,
        length(rtrim(fresh.partner_focal_point_phone, ' ')) - 64
    ) <= 0
