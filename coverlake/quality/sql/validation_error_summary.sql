WITH records AS (
    SELECT
        table_name,
        count(*) OVER (PARTITION BY table_name) AS all_records,
        CASE
            WHEN validation_errors <> '' THEN split(validation_errors, '|')
            WHEN is_valid_record IS NULL THEN ['UNDECIDED']
        END AS codes
    FROM (
        SELECT 'validated_policies' AS table_name, * FROM {{validated_policies}}
        UNION ALL BY NAME
        SELECT 'validated_claims' AS table_name, * FROM {{validated_claims}}
    )
)
SELECT
    table_name,
    error_code,
    count(*) AS record_count,
    count(*) FILTER (len(codes) = 1) AS sole_count,
    count(*) / max(all_records) AS record_share
FROM (SELECT *, unnest(codes) AS error_code FROM records)
GROUP BY ALL
