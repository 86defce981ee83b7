-- Silver policy rows, with the digits of the premium as they were written.
WITH trimmed AS (
    SELECT trim(COLUMNS('^[a-z]'), ' '), COLUMNS('^_') FROM raw_policies
),
repaired AS (
    SELECT
        * REPLACE (
            if(ssn SIMILAR TO '\d{9}', ssn[1:3] || '-' || ssn[4:5] || '-' || ssn[6:], ssn) AS ssn,
            if(
                lower(email) LIKE '%example.com' AND lower(email) NOT LIKE '%@example.com',
                replace(lower(email), 'example.com', '@example.com'),
                nullif(lower(email), '')
            ) AS email,
            nullif(phone, '') AS phone,
            if(state ILIKE 'up', 'Uttar Pradesh', state) AS state,
            right('000000' || translate(nullif(zip, ''), 'O-', '0')[:6], 6) AS zip,
            upper(policy_type) AS policy_type,
            replace(effective_date, '/', '-') AS effective_date,
            replace(expiration_date, '/', '-') AS expiration_date,
            upper(payment_frequency) AS payment_frequency,
            upper(renewal_flag) AS renewal_flag,
            upper(policy_status) AS policy_status,
            array_to_string(
                [upper(word[1]) || lower(word[2:]) FOR word IN split(marital_status, ' ')], ' '
            ) AS marital_status
        ),
        nullif(regexp_extract(replace(annual_premium, ',', ''), '^[+-]?\d+(\.\d+)?$'), '')
            AS premium_digits
    FROM trimmed
)
SELECT
    * REPLACE (
        try_cast(regexp_extract(effective_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS effective_date,
        try_cast(regexp_extract(expiration_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS expiration_date,
        premium_digits::DOUBLE AS annual_premium
    ),
    (zip SIMILAR TO '\d{6}') IS TRUE AS is_zip_valid,
    (annual_premium <> '') IS TRUE AND (premium_digits::DOUBLE < 0) IS NOT TRUE AS is_premium_valid,
    (email LIKE '%@%.%') IS TRUE AS is_email_valid,
    (ssn SIMILAR TO '\d{3}-\d\d-\d{4}') IS TRUE AS is_ssn_valid,
    phone IS NOT NULL AS is_phone_valid
FROM repaired
