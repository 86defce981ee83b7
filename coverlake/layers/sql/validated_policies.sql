SELECT DISTINCT ON (policy_number) *
FROM {{judged_policy_rows}}
ORDER BY _loaded_at DESC, _row_number DESC, _source_file DESC
