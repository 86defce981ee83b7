SELECT
    claim_id, policy_number, customer_id, claim_type, incident_date, fnol_datetime, status,
    report_channel, total_incurred, total_paid,
    date_sub('hour', incident_date::TIMESTAMP, fnol_datetime)::DECIMAL(10, 2)
        AS claim_response_time_hrs,
    (
        ((total_paid * 100)::HUGEINT * 100000 // nullif(total_incurred * 100, 0)::HUGEINT + 5) // 10
        * 0.0001
    )::DECIMAL(6, 4) AS paid_to_incurred_ratio,
    status = 'CLOSED' AS is_closed,
    CASE
        WHEN total_incurred < 5000 THEN 'LOW'
        WHEN total_incurred < 20000 THEN 'MEDIUM'
        WHEN total_incurred < 50000 THEN 'HIGH'
        ELSE 'CRITICAL'
    END AS severity_bucket,
    _source_file
FROM {{validated_claims}}
WHERE is_valid_record
