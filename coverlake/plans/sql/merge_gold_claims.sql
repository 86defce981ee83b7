WITH all_rows AS (FROM raw_claims),
initial AS (
    WITH raw_claims AS (FROM all_rows WHERE _loaded_at < '2026-02-15')
    SELECT claim_id AS record_key, * FROM {{gold_claims}}
),
incremental AS (
    WITH raw_claims AS (FROM all_rows WHERE _loaded_at >= '2026-02-15')
    SELECT claim_id AS record_key, * FROM {{stream_gold_claims}}
)
FROM {{merged_gold_rows}}
