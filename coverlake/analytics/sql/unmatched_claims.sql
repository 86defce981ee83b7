SELECT
    claim_id,
    claim.policy_number,
    total_paid,
    CASE
        WHEN trim(claim.policy_number, ' ') = '' THEN 'NO_POLICY_NUMBER'
        WHEN policy.policy_number IS NULL THEN 'UNKNOWN_POLICY'
        ELSE 'INVALID_POLICY'
    END AS match_class
FROM {{curated_claims}} AS claim
LEFT JOIN {{validated_policies}} AS policy USING (policy_number)
WHERE is_valid_record IS NOT TRUE
