SELECT DISTINCT
    role_name, policy_number, customer_id, customer_full_name,
    if(role_name = 'ADMIN_ROLE', ssn, 'XXX-XX-' || regexp_extract(ssn, '\d{4}')) AS ssn,
    if(role_name = 'ADMIN_ROLE', email, '****') AS email,
    if(role_name = 'ADMIN_ROLE', phone, '****') AS phone,
    policy_type, annual_premium, agent_id, agency_region
FROM {{policies_full}} JOIN region_role_mapping ON allowed_region IN ('ALL', agency_region)
