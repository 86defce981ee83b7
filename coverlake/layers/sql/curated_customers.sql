SELECT DISTINCT ON (customer_id)
    customer_id, first_name, last_name, ssn, marital_status, email, phone, _source_file
FROM {{validated_policies}}
WHERE is_valid_record
ORDER BY _loaded_at DESC, effective_date DESC, _row_number DESC, _source_file DESC
