WITH old_rows AS {{old_claim_documents}},
initial AS (
    WITH raw_claim_documents AS (FROM old_rows)
    SELECT claim_id AS record_key, * FROM {{curated_claims}}
),
incremental AS (SELECT claim_id AS record_key, * FROM {{curated_claims}})
FROM {{merged_curated_rows}}
