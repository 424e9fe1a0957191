-- The warehouse's length limits for plain text, in code points.
SELECT mart, unnest(map_keys(limits)) AS column_name, unnest(map_values(limits)) AS max_length
FROM (VALUES
    ('partner', MAP {
        'schema_name': 50, 'partner_type': 50, 'name': 255, 'short_name': 50, 'description': 255,
        'shared_with': 255, 'shared_partner': 50, 'street_address': 500, 'city': 32,
        'postal_code': 32, 'country': 32, 'address': 255, 'email': 255, 'phone_number': 32,
        'vendor_number': 30, 'alternate_name': 255, 'rating': 50, 'type_of_assessment': 50,
        'core_values_assessment': 1024, 'cso_type': 50
    }),
    ('agreement', MAP {
        'schema_name': 50, 'partner_partner_type': 50, 'partner_name': 255,
        'agreement_type': 10, 'agreement_number': 45, 'attached_agreement': 255,
        'signed_by_first_name': 30, 'signed_by_last_name': 30, 'signed_by_email': 254,
        'partner_manager_title': 64, 'partner_manager_first_name': 64, 'partner_manager_last_name': 64,
        'partner_manager_email': 128, 'partner_manager_phone': 64, 'status': 32
    }),
    ('intervention', MAP {
        'schema_name': 50, 'document_type': 255, 'number': 64, 'title': 256, 'status': 32,
        'prc_review_document': 1024, 'population_focus': 130, 'signed_pd_document': 1024,
        'org_signatory_first_name': 30, 'org_signatory_last_name': 30, 'org_signatory_email': 254,
        'partner_signatory_title': 64, 'partner_signatory_first_name': 64,
        'partner_signatory_last_name': 64, 'partner_signatory_email': 128, 'partner_signatory_phone': 64,
        'org_focal_point_first_name': 30, 'org_focal_point_last_name': 30, 'org_focal_point_email': 254,
        'partner_focal_point_title': 64, 'partner_focal_point_first_name': 64,
        'partner_focal_point_last_name': 64, 'partner_focal_point_email': 128,
        'partner_focal_point_phone': 64
    })
) marts (mart, limits)
