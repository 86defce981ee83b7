-- The non-blank lines of each claim file's first landing, and why a load would reject them.
WITH lines AS (
    SELECT * FROM claim_file_lines QUALIFY landed_at = min(landed_at) OVER (PARTITION BY file_name)
),
raw_claim_documents AS (SELECT line_text AS raw_data FROM lines)
SELECT
    *,
    if(line_text IN (SELECT raw_data FROM {{readable_claim_documents}}), NULL, 'BAD_JSON') AS reason
FROM lines
WHERE trim(line_text, ' ') <> ''
