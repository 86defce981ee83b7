-- Every raw policy row that has both keys, standardised and checked.
WITH trimmed AS (
    SELECT
        policy_number,
        customer_id,
        trim(COLUMNS(* EXCLUDE (policy_number, customer_id, _loaded_at, _source_file, _row_number)), ' '),
        (email SIMILAR TO '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') IS TRUE AS is_valid_email,
        (regexp_replace(phone, '\D', '', 'g') SIMILAR TO '1?\d{10}') IS TRUE AS is_valid_phone,
        (zip SIMILAR TO '[\s\v\pZ\x{FEFF}]*\d{5}(-\d{4})?[\s\v\pZ\x{FEFF}]*') IS TRUE AS is_valid_zip,
        (ssn SIMILAR TO '[\s\v\pZ\x{FEFF}]*\d{3}-\d\d-\d{4}[\s\v\pZ\x{FEFF}]*') IS TRUE AS is_valid_ssn,
        COLUMNS('^_')
    FROM raw_policies
    WHERE '' NOT IN (trim(policy_number, ' '), trim(customer_id, ' '))
),
capitalised AS (
    SELECT
        *,
        array_to_string(
            [
                upper(word[1]) || lower(word[2:])
                FOR word IN split(COLUMNS('^(first_name|last_name|city|marital_status)$'), ' ')
            ],
            ' '
        ) AS "proper_\1"
    FROM trimmed
),
typed AS (
    SELECT
        * EXCLUDE (proper_first_name, proper_last_name, proper_city, proper_marital_status)
        REPLACE (
            proper_first_name AS first_name,
            proper_last_name AS last_name,
            lower(email) AS email,
            proper_city AS city,
            upper(state) AS state,
            upper(policy_type) AS policy_type,
            try_cast(regexp_extract(effective_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS effective_date,
            try_cast(regexp_extract(expiration_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS expiration_date,
            try_cast(regexp_extract(annual_premium, '^[+-]?\d+(\.\d+)?$') AS DECIMAL(12, 2))
                AS annual_premium,
            upper(payment_frequency) AS payment_frequency,
            CASE
                WHEN lower(renewal_flag) IN ('y', 'yes') THEN true
                WHEN lower(renewal_flag) IN ('n', 'no') THEN false
            END AS renewal_flag,
            upper(policy_status) AS policy_status,
            proper_marital_status AS marital_status
        )
    FROM capitalised
)
SELECT
    COLUMNS('^[a-z]'),
    expiration_date > effective_date AS is_valid_dates,
    annual_premium > 0 AS is_valid_premium,
    is_valid_email AND is_valid_phone AND is_valid_zip AND is_valid_ssn AND is_valid_dates
        AND is_valid_premium AS is_valid_record,
    concat_ws(
        '|',
        if(NOT is_valid_email, 'INVALID_EMAIL', NULL),
        if(NOT is_valid_phone, 'INVALID_PHONE', NULL),
        if(NOT is_valid_zip, 'INVALID_ZIP', NULL),
        if(NOT is_valid_ssn, 'INVALID_SSN', NULL),
        if(NOT is_valid_dates, 'INVALID_DATES', NULL),
        if(NOT is_valid_premium, 'INVALID_PREMIUM', NULL)
    ) AS validation_errors,
    COLUMNS('^_')
FROM typed
