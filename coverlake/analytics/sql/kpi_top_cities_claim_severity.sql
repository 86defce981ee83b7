SELECT
    *,
    (((total_paid * 1000)::HUGEINT // claim_count + 5) // 10 * 0.01)::DECIMAL(14, 2) AS avg_paid,
    (rank() OVER (PARTITION BY state ORDER BY total_paid DESC))::INTEGER AS total_rank,
    (rank() OVER (PARTITION BY state ORDER BY avg_paid DESC))::INTEGER AS avg_rank
FROM (
    SELECT state, city, count(*) AS claim_count, sum(total_paid)::DECIMAL(24, 2) AS total_paid
    FROM {{curated_claims}} JOIN {{policies_full}} USING (policy_number)
    GROUP BY ALL
)
