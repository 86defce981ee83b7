UNPIVOT (
    SELECT
        count(*) AS TOTAL_ROWS,
        count(*) - count(nullif(policy_number, '')) AS NULL_POLICY_NUMBER,
        count(*) - count(nullif(customer_id, '')) AS NULL_CUSTOMER_ID,
        count(*) FILTER (NOT is_ssn_valid) AS SSN_STILL_BAD,
        count(*) FILTER (NOT is_email_valid) AS EMAIL_STILL_INVALID,
        count(*) FILTER (NOT is_phone_valid) AS PHONE_STILL_MISSING,
        count(*) FILTER (NOT is_zip_valid) AS ZIP_INVALID_COUNT,
        count(*) FILTER (' ' IN (email[1], email[-1])) AS EMAIL_STILL_WHITESPACE,
        count(*) - count(zip) AS ZIP_NULL,
        count(*) - count(effective_date) AS EFF_DATE_NULL,
        count(*) - count(expiration_date) AS EXP_DATE_NULL,
        count(*) - count(annual_premium) AS PREMIUM_NULL,
        count(*) FILTER (annual_premium < 0) AS PREMIUM_NEGATIVE
    FROM {{silver_policies}}
) ON COLUMNS(*) INTO NAME check_name VALUE cnt
