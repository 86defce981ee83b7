WITH old_rows AS {{old_policies}},
initial AS (
    WITH raw_policies AS (FROM old_rows)
    SELECT policy_number AS record_key, * FROM {{curated_policies}}
),
incremental AS (SELECT policy_number AS record_key, * FROM {{curated_policies}})
FROM {{merged_curated_rows}}
