-- The latest row of each stored agreement, and how many others it had.
SELECT *, count(*) OVER agreement - 1 AS removed_rows
FROM wh_agreement
WINDOW agreement AS (PARTITION BY schema_name, agreement_id)
QUALIFY 1 = row_number() OVER (
    agreement ORDER BY
        modified DESC NULLS LAST, created DESC NULLS LAST, partner_id DESC NULLS LAST,
        partner_partner_type DESC NULLS LAST, partner_name DESC NULLS LAST,
        country_programme_id DESC NULLS LAST, agreement_type DESC NULLS LAST,
        agreement_number DESC NULLS LAST, attached_agreement DESC NULLS LAST,
        start_date DESC NULLS LAST, end_date DESC NULLS LAST,
        signed_by_id DESC NULLS LAST, signed_by_org_date DESC NULLS LAST,
        signed_by_first_name DESC NULLS LAST, signed_by_last_name DESC NULLS LAST,
        signed_by_email DESC NULLS LAST, signed_by_partner_date DESC NULLS LAST,
        partner_manager_id DESC NULLS LAST, partner_manager_title DESC NULLS LAST,
        partner_manager_first_name DESC NULLS LAST, partner_manager_last_name DESC NULLS LAST,
        partner_manager_email DESC NULLS LAST, partner_manager_phone DESC NULLS LAST,
        status DESC NULLS LAST
)
