WITH delivered AS (
    SELECT 'policies' AS kind, policy_number AS record_key, _loaded_at, _source_file, _row_number
    FROM {{silver_policies}}
    UNION ALL
    SELECT 'claims', claim_id, _loaded_at, _source_file, _row_number FROM {{silver_claims}}
), rejected AS (
    SELECT replace(target_table, 'gold_', '') AS kind, reason, _loaded_at, _source_file, _row_number
    FROM {{gold_rejected_rows}}
), aged AS (
    SELECT *, row_number() OVER (
        PARTITION BY kind, record_key, reason ORDER BY (_loaded_at, _row_number, _source_file) DESC
    ) AS age
    FROM delivered
    LEFT JOIN rejected USING (kind, _loaded_at, _source_file, _row_number)
)
SELECT
    'raw_' || kind AS table_name,
    _source_file,
    _loaded_at,
    count(*) AS raw_rows,
    count(reason) AS quarantined_rows,
    count(*) FILTER (reason IS NULL AND age > 1) AS replaced_rows,
    count(*) FILTER (reason IS NULL AND age = 1) AS gold_rows
FROM aged
GROUP BY ALL
