SELECT
    column_name,
    CASE
        WHEN column_name IN ('state', 'renewal_flag') THEN 10
        WHEN column_name IN ('ssn', 'zip', 'effective_date', 'expiration_date') THEN 20
        WHEN column_name IN (
            'phone', 'annual_premium', 'payment_frequency', 'policy_status', 'marital_status'
        ) THEN 30
        WHEN column_name IN ('policy_number', 'customer_id', 'policy_type', 'agent_id') THEN 50
        WHEN column_name IN ('first_name', 'last_name', 'city', 'agency_region') THEN 100
        WHEN column_name = 'agency_name' THEN 200
        WHEN column_name = 'email' THEN 255
        WHEN column_name = 'address' THEN 500
    END AS declared_width,
    count(*) FILTER (length(cell) > declared_width) AS too_long,
    max(length(cell))::INTEGER AS max_length
FROM raw_policies UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('^[a-z]')))
GROUP BY column_name
