WITH old_rows AS {{old_policies}},
initial AS (WITH raw_policies AS (FROM old_rows) FROM {{curated_parties}}),
incremental AS {{curated_parties}}
FROM {{merged_curated_rows}}
