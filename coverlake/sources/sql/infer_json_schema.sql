WITH RECURSIVE used AS (
    SELECT (_loaded_at, _source_file, _row_number)::VARCHAR AS document, raw_data::JSON AS root
    FROM {{readable_claim_documents}}
),
walk AS (
    SELECT document, NULL::VARCHAR AS member_path, root AS node FROM used
    UNION ALL
    SELECT
        document,
        if(json_type(node) = 'ARRAY', member_path || '[]', concat_ws('.', member_path, child.key)),
        child.value
    FROM walk, json_each(walk.node) AS child
    WHERE json_type(node) IN ('ARRAY', 'OBJECT')
),
kinds AS (
    SELECT
        *,
        CASE
            WHEN json_type(node) IN ('ARRAY', 'BOOLEAN', 'OBJECT') THEN lower(json_type(node))
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) <> 'NULL' THEN 'number'
            ELSE 'null'
        END AS kind
    FROM walk
)
SELECT
    member_path,
    string_agg(DISTINCT kind, ',' ORDER BY kind) AS json_kinds,
    count(DISTINCT document) AS document_count,
    count(DISTINCT document) < (SELECT count(*) FROM used) AS is_optional
FROM kinds
WHERE member_path IS NOT NULL
GROUP BY member_path
