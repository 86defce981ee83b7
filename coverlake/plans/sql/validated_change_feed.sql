WITH old_rows AS {{old_policies}},
old_documents AS {{old_claim_documents}},
earlier AS (
    WITH raw_policies AS (FROM old_rows), raw_claim_documents AS (FROM old_documents)
    FROM {{validated_cells}}
)
SELECT
    table_name,
    record_key,
    CASE 0
        WHEN count(earlier.record_key) THEN 'INSERT'
        WHEN count(later.record_key) THEN 'DELETE'
        ELSE 'UPDATE'
    END AS change_type,
    if(change_type = 'UPDATE', string_agg(column_name, ',' ORDER BY column_name), NULL)
        AS changed_columns,
    max(earlier.is_valid_record) AS was_valid,
    max(later.is_valid_record) AS is_valid
FROM earlier FULL JOIN {{validated_cells}} AS later USING (table_name, record_key, column_name)
WHERE earlier.content IS DISTINCT FROM later.content
GROUP BY table_name, record_key
