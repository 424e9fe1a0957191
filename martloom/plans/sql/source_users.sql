-- The users that all tenants share.
SELECT id, first_name, last_name, email FROM src_user
