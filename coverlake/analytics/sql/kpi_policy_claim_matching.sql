SELECT
    count(*) AS claim_count,
    count(*) FILTER (is_valid_record) AS matched_claims,
    count(policy.policy_number) - matched_claims AS invalid_policy,
    count(*) FILTER (policy.policy_number IS NULL AND trim(claim.policy_number, ' ') <> '')
        AS unknown_policy,
    count(*) FILTER (trim(claim.policy_number, ' ') = '') AS no_policy_number,
    matched_claims / nullif(claim_count, 0) AS match_share,
    coalesce(sum(total_paid) FILTER (is_valid_record IS NOT TRUE), 0)::DECIMAL(24, 2)
        AS unmatched_paid
FROM {{curated_claims}} AS claim
LEFT JOIN {{validated_policies}} AS policy USING (policy_number)
