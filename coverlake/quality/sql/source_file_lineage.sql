WITH fates AS (
    SELECT 'raw_policies' AS table_name, _loaded_at, _source_file, _row_number,
        judged.policy_number AS record_key, is_valid_record
    FROM raw_policies
    LEFT JOIN {{judged_policy_rows}} AS judged USING (_loaded_at, _source_file, _row_number)
    UNION ALL
    SELECT 'raw_claim_documents', _loaded_at, _source_file, _row_number, claim_id, is_valid_record
    FROM raw_claim_documents
    LEFT JOIN {{judged_claim_rows}} USING (_loaded_at, _source_file, _row_number)
)
SELECT
    table_name,
    _source_file,
    _loaded_at,
    count(*) AS raw_rows,
    count(*) - count(record_key) AS quarantined_rows,
    count(record_key) FILTER (age > 1) AS replaced_rows,
    count(record_key) FILTER (age = 1 AND is_valid_record IS NOT TRUE) AS invalid_rows,
    count(record_key) FILTER (age = 1 AND is_valid_record) AS curated_rows
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY table_name, record_key ORDER BY (_loaded_at, _row_number, _source_file) DESC
    ) AS age
    FROM fates
)
GROUP BY ALL
