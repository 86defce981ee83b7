WITH old_rows AS {{old_policies}},
new_rows AS {{new_policies}},
initial AS (
    WITH raw_policies AS (FROM old_rows)
    SELECT policy_number AS record_key, * FROM {{validated_policies}}
),
incremental AS (
    WITH raw_policies AS (FROM new_rows)
    SELECT policy_number AS record_key, * FROM {{validated_policies}}
)
SELECT
    merged.* EXCLUDE (first_run, last_run) REPLACE (
        coalesce(initial._loaded_at, merged._loaded_at) AS _loaded_at,
        coalesce(initial._row_number, merged._row_number) AS _row_number
    ),
    last_run AS _validated_at
FROM {{last_run_per_key}} AS merged LEFT JOIN initial USING (policy_number)
