-- The data lines of each policy file's first landing, and why a strict load would reject them.
WITH lines AS (
    SELECT * FROM policy_file_lines QUALIFY landed_at = min(landed_at) OVER (PARTITION BY file_name)
)
SELECT
    *,
    CASE
        WHEN fields IS NULL THEN 'BROKEN_QUOTE'
        WHEN len(fields) < 22 THEN 'TOO_FEW_FIELDS'
        WHEN len(fields) > 22 THEN 'TOO_MANY_FIELDS'
    END AS reason
FROM {{split_csv_lines}}
WHERE line_no <> 1
