SELECT
    * EXCLUDE (premium_digits, _loaded_at, _source_file, _row_number),
    _loaded_at, _source_file, _row_number
FROM {{cleaned_policy_rows}}
