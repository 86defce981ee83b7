WITH old_rows AS {{old_policies}},
initial AS (
    WITH raw_policies AS (FROM old_rows) SELECT customer_id AS record_key, * FROM {{gold_addresses}}
),
incremental AS (SELECT customer_id AS record_key, * FROM {{gold_addresses}})
FROM {{merged_gold_rows}}
