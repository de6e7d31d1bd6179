SELECT email, name, if(organization <> '', organization, 'Independent') AS organization_name, role_code, created_at
FROM oltp_users
