SELECT *, entity || ':' || entity_id AS record_key
FROM (
    SELECT 'customer' AS entity, customer_id AS entity_id, email AS detail, _source_file
    FROM {{curated_customers}}
    UNION ALL
    SELECT 'address', customer_id, street_address, _source_file FROM {{curated_addresses}}
    UNION ALL
    SELECT 'agent', agent_id, agency_name, _source_file FROM {{curated_agents}}
)
