SELECT
    user_name, role_type, customer_id, first_name, last_name, masked.ssn, marital_status,
    masked.email, masked.phone
FROM {{customer_readers}}
JOIN {{gold_customers}} USING (customer_id)
JOIN {{masked_customer_contacts}} AS masked USING (customer_id)
WHERE viewer = replace(role_type, 'CUSTOMER', 'OWNER')
