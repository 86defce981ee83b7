WITH old_rows AS {{old_policies}},
new_rows AS {{new_policies}},
initial AS (
    WITH raw_policies AS (FROM old_rows) SELECT customer_id AS record_key, * FROM {{gold_customers}}
),
incremental AS (
    WITH raw_policies AS (FROM new_rows) SELECT customer_id AS record_key, * FROM {{gold_customers}}
)
FROM {{merged_gold_rows}}
