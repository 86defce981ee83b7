SELECT
    claim_id,
    if(claim_id <> '', row_number() OVER versions, 1) AS occurrence,
    occurrence > 1 AS is_duplicate,
    if(claim_id <> '', min(_loaded_at) OVER versions, _loaded_at) AS first_loaded_at,
    _loaded_at, _source_file, _row_number
FROM {{silver_claims}}
WINDOW versions AS (PARTITION BY claim_id ORDER BY _loaded_at, _row_number, _source_file)
