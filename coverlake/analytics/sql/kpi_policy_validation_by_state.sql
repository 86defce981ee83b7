SELECT
    state,
    count(*) AS policy_count,
    count(*) FILTER (is_valid_dates IS NOT TRUE) AS bad_dates,
    count(*) FILTER (is_valid_premium IS NOT TRUE) AS bad_premium,
    count(*) FILTER ((is_valid_dates AND is_valid_premium) IS NOT TRUE) AS invalid_policies,
    invalid_policies / policy_count AS invalid_share,
    (rank() OVER (ORDER BY invalid_policies DESC))::INTEGER AS state_rank
FROM {{validated_policies}}
GROUP BY state
