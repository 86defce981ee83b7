SELECT DISTINCT user_name, policy.*
FROM {{gold_policies}} AS policy
JOIN user_role_mapping
    ON role_type = 'MANAGER'
    OR role_type = 'AGENT' AND mapped_id = agent_id
    OR role_type = 'CUSTOMER' AND mapped_id = customer_id
