-- Per column: all rows, those that aren't null, and those that aren't blank either.
WITH counted AS (
    SELECT 'raw_policies' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
        FROM raw_policies
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_claims' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
        FROM raw_claims
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'audit_log' AS table_name, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''))]
        FROM audit_log
    ) UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    counts[1] AS row_count,
    counts[1] - counts[2] AS null_count,
    counts[2] - counts[3] AS blank_count,
    (null_count + blank_count) / nullif(row_count, 0) AS missing_share
FROM counted
