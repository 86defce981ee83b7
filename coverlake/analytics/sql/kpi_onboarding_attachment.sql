SELECT
    *,
    (first_claim_date - onboarding_date)::INTEGER AS days_to_first_claim,
    if(onboarding_date >= '2025-04-01', 'NEW', 'EXISTING') AS cohort,
    avg(days_to_first_claim) OVER (PARTITION BY cohort) AS cohort_avg_days,
    avg((first_claim_date IS NOT NULL)::INTEGER) OVER (PARTITION BY cohort) AS cohort_claim_share
FROM (
    SELECT
        customer_id,
        onboarding_date,
        min(fnol_datetime::DATE) FILTER (fnol_datetime >= onboarding_date) AS first_claim_date
    FROM (
        SELECT customer_id, min(effective_date) AS onboarding_date
        FROM {{curated_policies}}
        GROUP BY ALL
    )
    LEFT JOIN {{curated_claims}} USING (customer_id)
    GROUP BY ALL
)
