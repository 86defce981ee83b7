WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY operation, target_table
                                 ORDER BY executed_at NULLS FIRST, log_id) AS turn
    FROM audit_log
)
SELECT operation, target_table, count(*) AS runs,
       count(*) FILTER (status = 'FAILED') AS failures,
       coalesce(sum(rows_affected), 0)::BIGINT AS rows_affected,
       max(executed_at) AS last_executed_at,
       arg_max_null(status, turn) AS last_status,
       max(executed_at) FILTER (status = 'FAILED') AS last_failed_at,
       arg_max_null(error_message, turn) FILTER (status = 'FAILED') AS last_error
FROM ranked
GROUP BY operation, target_table
