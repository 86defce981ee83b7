UNPIVOT (
    SELECT
        count(*) AS TOTAL_ROWS,
        count(*) - count(nullif(trim(policy_number, ' '), '')) AS NULL_POLICY_NUMBER,
        count(*) - count(nullif(trim(customer_id, ' '), '')) AS NULL_CUSTOMER_ID,
        count(*) - count(nullif(trim(phone, ' '), '')) AS PHONE_MISSING,
        count(*) - count(nullif(trim(zip, ' '), '')) AS ZIP_MISSING,
        count(*) - count(nullif(trim(annual_premium, ' '), '')) AS PREMIUM_MISSING,
        count(*) FILTER (occurrence = 2) AS DUPLICATE_POLICY_NUMBER,
        count(*) FILTER (ssn NOT SIMILAR TO ' *(\d{3}-\d\d-\d{4})? *') AS SSN_BAD_FORMAT,
        count(*) FILTER (zip NOT SIMILAR TO ' *\d* *') AS ZIP_NON_NUMERIC,
        count(*) FILTER ((email LIKE '%@%.%') IS NOT TRUE) AS EMAIL_MISSING_OR_INVALID,
        count(*) FILTER (' ' IN (email[1], email[-1])) AS EMAIL_WHITESPACE,
        count(*) FILTER (' ' IN (city[1], city[-1])) AS CITY_WHITESPACE,
        count(*) FILTER (' ' IN (state[1], state[-1])) AS STATE_WHITESPACE,
        count(*) FILTER (contains(effective_date, '/')) AS EFFECTIVE_DATE_SLASH,
        count(*) FILTER (contains(expiration_date, '/')) AS EXPIRATION_DATE_SLASH,
        count(*) FILTER (contains(effective_date, '-')) AS EFFECTIVE_DATE_DASH,
        count(*) FILTER (contains(expiration_date, '-')) AS EXPIRATION_DATE_DASH,
        count(*) FILTER (contains(annual_premium, ',')) AS PREMIUM_HAS_COMMA,
        count(*) FILTER (annual_premium[1] = '-') AS PREMIUM_NEGATIVE,
        (SELECT count(*) FROM {{silver_policies}} WHERE expiration_date < effective_date)
            AS EXPIRY_BEFORE_EFFECTIVE
    FROM (SELECT *, row_number() OVER (PARTITION BY policy_number) AS occurrence FROM raw_policies)
) ON COLUMNS(*) INTO NAME check_name VALUE cnt
