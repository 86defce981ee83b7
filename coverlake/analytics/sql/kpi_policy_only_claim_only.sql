SELECT
    policy_number,
    if(count(claim_id) = 0, 'POLICY_ONLY', if(annual_premium IS NULL, 'CLAIM_ONLY', 'BOTH'))
        AS presence,
    annual_premium,
    count(claim_id) AS claim_count,
    coalesce(sum(total_paid), 0)::DECIMAL(24, 2) AS total_paid
FROM {{curated_policies}} FULL JOIN {{curated_claims}} USING (policy_number)
WHERE trim(policy_number, ' ') <> ''
GROUP BY policy_number, annual_premium
