SELECT DISTINCT ON (claim_id) *
FROM {{judged_claim_rows}}
ORDER BY _loaded_at DESC, _row_number DESC, _source_file DESC
