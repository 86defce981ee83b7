-- Of "initial" and "incremental", the row of the last run that has each record_key.
SELECT DISTINCT ON (record_key)
    * EXCLUDE (record_key), min(last_run) OVER (PARTITION BY record_key) AS first_run
FROM (
    SELECT *, TIMESTAMP '2026-02-15' AS last_run FROM initial
    UNION ALL
    SELECT *, TIMESTAMP '2026-04-01' FROM incremental
)
ORDER BY last_run DESC
