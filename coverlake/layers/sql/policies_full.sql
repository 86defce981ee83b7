SELECT
    policy_number, customer_id, first_name, last_name,
    first_name || ' ' || last_name AS customer_full_name,
    ssn, email, phone, marital_status, street_address AS address, city, state, zip,
    policy.* EXCLUDE (policy_number, customer_id, agent_id, _source_file),
    agent_id, agency_name, agency_region
FROM {{curated_policies}} AS policy
LEFT JOIN {{curated_customers}} USING (customer_id)
LEFT JOIN {{curated_addresses}} USING (customer_id)
LEFT JOIN {{curated_agents}} USING (agent_id)
