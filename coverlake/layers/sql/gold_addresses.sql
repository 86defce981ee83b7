SELECT DISTINCT ON (customer_id) customer_id, address AS street_address, city, state, zip
FROM {{silver_policies}}
WHERE customer_id <> ''
ORDER BY _loaded_at DESC, _row_number DESC, _source_file DESC
