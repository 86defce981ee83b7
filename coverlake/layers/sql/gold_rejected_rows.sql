SELECT * FROM (
    SELECT
        'gold_policies' AS target_table,
        policy_number AS record_key,
        CASE
            WHEN coalesce(policy_number, '') = '' THEN 'MISSING_POLICY_NUMBER'
            WHEN coalesce(customer_id, '') = '' THEN 'MISSING_CUSTOMER_ID'
            WHEN coalesce(agent_id, '') = '' THEN 'MISSING_AGENT_ID'
            WHEN try_cast(coalesce(premium_digits, '0') AS DECIMAL(12, 2)) IS NULL
                THEN 'AMOUNT_OVERFLOW'
        END AS reason,
        _loaded_at, _source_file, _row_number
    FROM {{cleaned_policy_rows}}
    UNION ALL
    SELECT
        'gold_claims',
        claim_id,
        CASE
            WHEN coalesce(claim_id, '') = '' THEN 'MISSING_CLAIM_ID'
            WHEN is_duplicate THEN 'DUPLICATE'
            WHEN try_cast(coalesce(incurred_digits, '0') AS DECIMAL(12, 2)) IS NULL
                OR try_cast(coalesce(paid_digits, '0') AS DECIMAL(12, 2)) IS NULL
                THEN 'AMOUNT_OVERFLOW'
        END,
        _loaded_at, _source_file, _row_number
    FROM {{cleaned_claim_rows}}
)
WHERE reason IS NOT NULL
