-- Every claim document that has both keys, flattened and checked.
WITH members AS (
    SELECT
        raw_data ->> 'claim_id' AS claim_id,
        raw_data ->> 'policy_number' AS policy_number,
        raw_data ->> 'customer_id' AS customer_id,
        upper(raw_data ->> '$.structured_address.state') AS state,
        raw_data ->> '$.structured_address.city' AS city,
        raw_data ->> '$.structured_address.zip' AS zip,
        upper(raw_data ->> 'claim_type') AS claim_type,
        trim(raw_data ->> 'incident_date', ' ') AS incident_date,
        trim(raw_data ->> 'fnol_datetime', ' ') AS fnol_datetime,
        upper(raw_data ->> 'status') AS status,
        upper(raw_data ->> 'report_channel') AS report_channel,
        trim(raw_data ->> 'total_incurred', ' ') AS total_incurred,
        trim(raw_data ->> 'total_paid', ' ') AS total_paid,
        COLUMNS('^_')
    FROM {{readable_claim_documents}}
),
typed AS (
    SELECT * REPLACE (
        array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN split(city, ' ')], ' ') AS city,
        try_cast(regexp_extract(incident_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS incident_date,
        CASE WHEN fnol_datetime SIMILAR TO '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?'
            THEN try_strptime(replace(fnol_datetime[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S')
        END AS fnol_datetime,
        try_cast(regexp_extract(total_incurred, '^[+-]?\d+(\.\d+)?$') AS DECIMAL(14, 2))
            AS total_incurred,
        try_cast(regexp_extract(total_paid, '^[+-]?\d+(\.\d+)?$') AS DECIMAL(14, 2)) AS total_paid
    )
    FROM members
    WHERE trim(claim_id, ' ') <> '' AND policy_number IS NOT NULL
)
SELECT
    COLUMNS('^[a-z]'),
    incident_date <= fnol_datetime AS is_valid_dates,
    total_paid BETWEEN 0 AND total_incurred AND total_incurred >= 0 AS is_valid_amounts,
    policy_number IN (SELECT policy_number FROM {{validated_policies}}) AS has_matching_policy,
    is_valid_dates AND is_valid_amounts AS is_valid_record,
    concat_ws(
        '|',
        if(NOT is_valid_dates, 'INVALID_DATES', NULL),
        if(total_paid > total_incurred, 'PAID_EXCEEDS_INCURRED', NULL),
        if(total_incurred < 0, 'NEGATIVE_INCURRED', NULL),
        if(total_paid < 0, 'NEGATIVE_PAID', NULL)
    ) AS validation_errors,
    COLUMNS('^_')
FROM typed
