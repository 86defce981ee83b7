SELECT DISTINCT ON (agent_id) agent_id, agency_name, agency_region, _source_file
FROM {{validated_policies}}
WHERE is_valid_record AND agent_id IS NOT NULL
ORDER BY _loaded_at DESC, _row_number DESC, _source_file DESC
