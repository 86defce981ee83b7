WITH old_rows AS {{old_policies}},
all_documents AS (FROM raw_claim_documents),
initial AS (
    WITH raw_policies AS (FROM old_rows),
    raw_claim_documents AS (FROM all_documents WHERE _loaded_at < '2026-02-15')
    SELECT claim_id AS record_key, * FROM {{validated_claims}}
),
incremental AS (
    WITH raw_claim_documents AS (FROM all_documents WHERE _loaded_at >= '2026-02-15')
    SELECT claim_id AS record_key, * FROM {{validated_claims}}
)
SELECT
    merged.* EXCLUDE (first_run, last_run) REPLACE (
        coalesce(initial._loaded_at, merged._loaded_at) AS _loaded_at,
        coalesce(initial._row_number, merged._row_number) AS _row_number
    ),
    last_run AS _validated_at
FROM {{last_run_per_key}} AS merged LEFT JOIN initial USING (claim_id)
