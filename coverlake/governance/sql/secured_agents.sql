SELECT DISTINCT user_name, agent.*
FROM {{gold_agents}} AS agent
JOIN user_role_mapping ON role_type = 'MANAGER' OR role_type = 'AGENT' AND mapped_id = agent_id
