SELECT DISTINCT
    role_name, claim_id, policy_number, customer_id, customer_full_name, claim_type, total_incurred,
    total_paid, severity_bucket, agency_region
FROM {{claims_full}} JOIN region_role_mapping ON allowed_region IN ('ALL', agency_region)
