SELECT DISTINCT ON (customer_id)
    customer_id, first_name, last_name, ssn, marital_status, email, phone
FROM {{silver_policies}}
WHERE customer_id <> ''
ORDER BY _loaded_at DESC, _row_number DESC, _source_file DESC
