-- Curating only the rows that win their load and are valid gives each key's last good version.
WITH good_policies AS (
    FROM raw_policies SEMI JOIN (
        FROM (
            SELECT DISTINCT ON (policy_number, _loaded_at) *
            FROM {{judged_policy_rows}}
            ORDER BY _row_number DESC, _source_file DESC
        )
        WHERE is_valid_record
    ) USING (_loaded_at, _source_file, _row_number)
),
good_documents AS (
    FROM raw_claim_documents SEMI JOIN (
        FROM (
            SELECT DISTINCT ON (claim_id, _loaded_at) *
            FROM {{judged_claim_rows}}
            ORDER BY _row_number DESC, _source_file DESC
        )
        WHERE is_valid_record
    ) USING (_loaded_at, _source_file, _row_number)
)
FROM (
    WITH raw_policies AS (FROM good_policies), raw_claim_documents AS (FROM good_documents)
    SELECT
        policy.*,
        count(claim_id) AS claim_count,
        coalesce(sum(total_incurred), 0)::DECIMAL(24, 2) AS total_incurred
    FROM {{curated_policies}} AS policy LEFT JOIN {{curated_claims}} USING (policy_number)
    GROUP BY ALL
)
