SELECT DISTINCT ON (policy_number)
    policy_number, customer_id, agent_id, policy_type, effective_date, expiration_date,
    try_cast(premium_digits AS DECIMAL(12, 2)) AS annual_premium,
    policy_status, renewal_flag, payment_frequency
FROM {{cleaned_policy_rows}}
WHERE '' NOT IN (policy_number, customer_id, agent_id)
    AND try_cast(coalesce(premium_digits, '0') AS DECIMAL(12, 2)) IS NOT NULL
ORDER BY _loaded_at DESC, _row_number DESC, _source_file DESC
