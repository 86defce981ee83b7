-- The silver claim rows that have an id and whose amounts fit the gold table.
SELECT
    claim_id, policy_number, customer_id, claim_type, incident_date, fnol_datetime, status,
    report_channel,
    try_cast(incurred_digits AS DECIMAL(12, 2)) AS total_incurred,
    abs(try_cast(paid_digits AS DECIMAL(12, 2))) AS total_paid,
    is_duplicate,
    (_loaded_at, _row_number, _source_file) AS load_order
FROM {{cleaned_claim_rows}}
WHERE claim_id <> '' AND try_cast(coalesce(COLUMNS('_digits$'), '0') AS DECIMAL(12, 2)) IS NOT NULL
