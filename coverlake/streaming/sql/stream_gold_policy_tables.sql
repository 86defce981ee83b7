SELECT policy.*, last_name, email, city, zip, agency_name, agency_region
FROM {{gold_policies}} AS policy
JOIN {{gold_customers}} USING (customer_id)
JOIN {{gold_addresses}} USING (customer_id)
JOIN {{gold_agents}} USING (agent_id)
