-- Which login sees which gold customer, in which role.
SELECT DISTINCT user_name, role_type, customer_id
FROM {{gold_customers}}
LEFT JOIN {{gold_policies}} USING (customer_id)
JOIN user_role_mapping
    ON role_type = 'MANAGER'
    OR role_type = 'AGENT' AND mapped_id = agent_id
    OR role_type = 'CUSTOMER' AND mapped_id = customer_id
