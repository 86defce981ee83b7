SELECT
    stage,
    file_name,
    loaded_at,
    count(line_no) AS rows_parsed,
    count(line_no) - count(reason) AS rows_loaded,
    count(reason) AS errors_seen,
    min(line_no) FILTER (reason IS NOT NULL) AS first_error_line,
    if(errors_seen = 0, 'Loaded', if(rows_loaded = 0, 'Load failed', 'Partially loaded')) AS status,
    status <> 'Loaded' AND loaded_at >= '2026-04-04' AS needs_attention
FROM (SELECT stage, file_name, min(landed_at) AS loaded_at FROM {{landed_lines}} GROUP BY ALL)
LEFT JOIN {{parsed_lines}} USING (stage, file_name)
GROUP BY stage, file_name, loaded_at
