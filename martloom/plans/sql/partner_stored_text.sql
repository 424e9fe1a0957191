-- Each partner's plain text as stored, and the columns in which it is too long.
-- uses: mart_partner
-- uses: length_limits
WITH cells AS (
    SELECT schema_name, partner_organization_id, column_name, value
    FROM mart_partner UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        partner_type, name, short_name, description, shared_with, shared_partner, street_address,
        city, postal_code, country, address, email, phone_number, vendor_number, alternate_name,
        rating, type_of_assessment, core_values_assessment, cso_type
    ))
), judged AS (
    SELECT *, coalesce(length(rtrim(value, ' ')) > max_length, false) AS refused
    FROM cells JOIN length_limits USING (column_name)
    WHERE mart = 'partner'
), stored AS (
    SELECT
        schema_name,
        partner_organization_id,
        column_name,
        CASE WHEN NOT refused THEN left(value, max_length) END AS value,
        coalesce(list_sort(list(column_name) FILTER (refused) OVER partner), []) AS too_long
    FROM judged
    WINDOW partner AS (PARTITION BY schema_name, partner_organization_id)
)
SELECT * FROM stored PIVOT (first(value) FOR column_name IN (
    'partner_type', 'name', 'short_name', 'description', 'shared_with', 'shared_partner',
    'street_address', 'city', 'postal_code', 'country', 'address', 'email', 'phone_number',
    'vendor_number', 'alternate_name', 'rating', 'type_of_assessment', 'core_values_assessment', 'cso_type'
))
