UNPIVOT (
    SELECT
        count(*) AS TOTAL_ROWS,
        count(*) - count(nullif(trim(claim_id, ' '), '')) AS NULL_CLAIM_ID,
        count(*) - count(nullif(trim(policy_number, ' '), '')) AS NULL_POLICY_NUMBER,
        count(*) - count(nullif(trim(customer_id, ' '), '')) AS NULL_CUSTOMER_ID,
        count(*) - count(nullif(trim(zip, ' '), '')) AS ZIP_MISSING,
        count(*) - count(nullif(trim(total_incurred, ' '), '')) AS INCURRED_MISSING,
        count(*) - count(nullif(trim(total_paid, ' '), '')) AS PAID_MISSING,
        count(*) FILTER (occurrence = 2) AS DUPLICATE_CLAIM_ID,
        count(*) FILTER (zip NOT SIMILAR TO ' *\d* *') AS ZIP_NON_NUMERIC,
        count(*) FILTER (contains(incident_date, '/')) AS INCIDENT_DATE_SLASH,
        count(*) FILTER (contains(incident_date, '-')) AS INCIDENT_DATE_DASH,
        count(*) FILTER (total_incurred[1] = '-') AS INCURRED_NEGATIVE,
        count(*) FILTER (total_paid[1] = '-') AS PAID_NEGATIVE,
        (SELECT count(*) FROM {{silver_claims}} WHERE is_overpaid) AS PAID_EXCEEDS_INCURRED,
        (
            SELECT count(nullif(trim(policy_number, ' '), ''))
            FROM raw_claims ANTI JOIN raw_policies USING (policy_number)
        ) AS ORPHAN_CLAIMS
    FROM (SELECT *, row_number() OVER (PARTITION BY claim_id) AS occurrence FROM raw_claims)
) ON COLUMNS(*) INTO NAME check_name VALUE cnt
