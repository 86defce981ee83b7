SELECT
    * EXCLUDE (incurred_digits, paid_digits, _loaded_at, _source_file, _row_number),
    _loaded_at, _source_file, _row_number
FROM {{cleaned_claim_rows}}
