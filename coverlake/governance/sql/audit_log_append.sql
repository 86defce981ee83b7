SELECT * FROM audit_log
UNION ALL BY NAME
SELECT
    (SELECT coalesce(max(log_id), 0) FROM audit_log) + step AS log_id,
    'LOAD' AS operation,
    target_table,
    rows_affected,
    'SUCCESS' AS status,
    'NIGHT_LOADER' AS executed_by,
    'LOADER_ROLE' AS executed_role,
    TIMESTAMP '2026-04-01' AS executed_at
FROM (
    VALUES
        (1, 'raw_policies', (SELECT count(*) FROM raw_policies)),
        (2, 'raw_claims', (SELECT count(*) FROM raw_claims)),
        (3, 'raw_claim_documents', (SELECT count(*) FROM raw_claim_documents))
) AS loads (step, target_table, rows_affected)
