SELECT
    claim_id, policy_number, claim.customer_id, first_name, last_name,
    first_name || ' ' || last_name AS customer_full_name,
    claim.* EXCLUDE (claim_id, policy_number, customer_id, _source_file),
    policy_type, policy_status, agency_name, agency_region
FROM {{curated_claims}} AS claim
LEFT JOIN {{curated_customers}} USING (customer_id)
LEFT JOIN {{curated_policies}} USING (policy_number)
LEFT JOIN {{curated_agents}} USING (agent_id)
