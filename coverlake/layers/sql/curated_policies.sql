SELECT
    policy_number, customer_id, agent_id, policy_type, effective_date, expiration_date,
    annual_premium, payment_frequency, renewal_flag, policy_status,
    (expiration_date - effective_date)::BIGINT AS policy_term_days,
    (((annual_premium * 100)::BIGINT + 6) // 12 * 0.01)::DECIMAL(12, 2) AS premium_per_month,
    policy_status = 'ACTIVE' AS is_active,
    _source_file
FROM {{validated_policies}}
WHERE is_valid_record
