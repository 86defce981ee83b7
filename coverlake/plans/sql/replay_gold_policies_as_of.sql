WITH all_rows AS (FROM raw_policies)
SELECT TIMESTAMP '2026-02-15' AS as_of, * FROM (
    WITH raw_policies AS (FROM all_rows WHERE _loaded_at < '2026-02-15') FROM {{gold_policies}}
)
UNION ALL
SELECT TIMESTAMP '2026-03-10', * FROM (
    WITH raw_policies AS (FROM all_rows WHERE _loaded_at < '2026-03-10') FROM {{gold_policies}}
)
UNION ALL
SELECT TIMESTAMP '2026-04-01', * FROM (
    WITH raw_policies AS (FROM all_rows WHERE _loaded_at < '2026-04-01') FROM {{gold_policies}}
)
