SELECT DISTINCT user_name, claim.*
FROM {{gold_claims}} AS claim
LEFT JOIN {{gold_policies}} USING (policy_number)
JOIN user_role_mapping
    ON role_type = 'MANAGER'
    OR role_type = 'AGENT' AND mapped_id = agent_id
    OR role_type = 'CUSTOMER' AND mapped_id = claim.customer_id
