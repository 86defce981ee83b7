SELECT
    if(is_ssn_valid, 'SSN_SAMPLE_FIXED', 'SSN_SAMPLE_BAD') AS check_name,
    ssn, _loaded_at, _source_file, _row_number
FROM {{silver_policies}}
QUALIFY row_number() OVER (PARTITION BY is_ssn_valid ORDER BY _loaded_at, _source_file, _row_number)
    <= if(is_ssn_valid, 3, 5)
