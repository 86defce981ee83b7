-- Silver claim rows, with the digits of both amounts as they were written.
WITH trimmed AS (
    SELECT trim(COLUMNS('^[a-z]'), ' '), COLUMNS('^_') FROM raw_claims
),
repaired AS (
    SELECT
        * REPLACE (
            nullif(policy_number, '') AS policy_number,
            nullif(customer_id, '') AS customer_id,
            if(state ILIKE 'up', 'Uttar Pradesh', state) AS state,
            right('000000' || translate(nullif(zip, ''), 'O-', '0')[:6], 6) AS zip,
            upper(claim_type) AS claim_type,
            try_cast(regexp_extract(replace(incident_date, '/', '-'), '^\d{4}-\d\d-\d\d$') AS DATE)
                AS incident_date,
            CASE WHEN fnol_datetime SIMILAR TO '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?'
                THEN try_strptime(replace(fnol_datetime[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S')
            END AS fnol_datetime,
            upper(status) AS status,
            lower(report_channel) AS report_channel
        ),
        nullif(regexp_extract(replace(COLUMNS('^total_(.*)'), ',', ''), '^[+-]?\d+(\.\d+)?$'), '')
            AS "\1_digits"
    FROM trimmed
)
SELECT
    * REPLACE (incurred_digits::DOUBLE AS total_incurred, abs(paid_digits::DOUBLE) AS total_paid),
    (zip SIMILAR TO '\d{6}') IS TRUE AS is_zip_valid,
    policy_number IS NOT NULL AS has_policy_link,
    (paid_digits::DOUBLE < 0) IS TRUE AS is_paid_negative,
    (paid_digits::DOUBLE > incurred_digits::DOUBLE) IS TRUE AS is_overpaid,
    claim_id IS NOT NULL AND rank() OVER (PARTITION BY claim_id ORDER BY _loaded_at) > 1
        AS is_duplicate
FROM repaired
