WITH old_rows AS {{old_policies}},
initial AS (
    WITH raw_policies AS (FROM old_rows) SELECT agent_id AS record_key, * FROM {{gold_agents}}
),
incremental AS (SELECT agent_id AS record_key, * FROM {{gold_agents}})
FROM {{merged_gold_rows}}
