UNPIVOT (
    SELECT
        count(*) AS TOTAL_ROWS,
        count(*) FILTER (NOT has_policy_link) AS NO_POLICY_LINK,
        count(*) FILTER (NOT is_zip_valid) AS ZIP_INVALID_COUNT,
        count(*) - count(incident_date) AS INCIDENT_DATE_NULL,
        count(*) - count(total_incurred) AS INCURRED_NULL,
        count(*) - count(total_paid) AS PAID_NULL,
        count(*) FILTER (is_paid_negative) AS PAID_NEGATIVE,
        count(*) FILTER (is_overpaid) AS OVERPAID,
        count(policy_number) - count(known_policy) AS ORPHAN_CLAIMS
    FROM {{silver_claims}}
    LEFT JOIN (SELECT DISTINCT policy_number AS known_policy FROM {{silver_policies}})
        ON policy_number = known_policy
) ON COLUMNS(*) INTO NAME check_name VALUE cnt
