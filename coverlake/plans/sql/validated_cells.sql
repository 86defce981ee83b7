-- Both validated tables with one row per record and column, lineage left out.
SELECT table_name, record_key, is_valid_record, cell.key AS column_name, cell.value::VARCHAR AS content
FROM (
    SELECT
        'validated_policies' AS table_name, policy_number AS record_key, is_valid_record,
        to_json(policy) AS cells
    FROM {{validated_policies}} AS policy
    UNION ALL
    SELECT 'validated_claims', claim_id, is_valid_record, to_json(claim)
    FROM {{validated_claims}} AS claim
), json_each(cells) AS cell
WHERE NOT starts_with(cell.key, '_')
