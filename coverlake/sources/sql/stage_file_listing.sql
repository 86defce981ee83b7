SELECT DISTINCT ON (stage, file_name)
    stage,
    file_name,
    count(*) OVER (PARTITION BY stage, file_name) AS landings,
    landed_at AS last_landed_at,
    count(*) AS line_count,
    sum(strlen(line_text) + 1)::BIGINT AS size_bytes
FROM {{landed_lines}}
GROUP BY stage, file_name, landed_at
ORDER BY landed_at DESC
