SELECT DISTINCT ON (customer_id)
    customer_id, address AS street_address, city, state, zip, _source_file
FROM {{validated_policies}}
WHERE is_valid_record AND address IS NOT NULL
ORDER BY _loaded_at DESC, effective_date DESC, _row_number DESC, _source_file DESC
