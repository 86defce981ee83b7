SELECT DISTINCT ON (agent_id) agent_id, agency_name, agency_region
FROM {{silver_policies}}
WHERE agent_id <> ''
ORDER BY _loaded_at DESC, _row_number DESC, _source_file DESC
