-- Quartiles and fences are multiples of an eighth of a cent, which doubles hold exactly.
WITH spread AS (
    SELECT
        *,
        (total_incurred * 100)::BIGINT AS cents,
        quantile_cont(cents, 0.25) OVER (PARTITION BY claim_type) AS q1,
        quantile_cont(cents, 0.75) OVER (PARTITION BY claim_type) AS q3
    FROM {{gold_claims}}
)
SELECT
    claim_id,
    claim_type,
    total_incurred,
    (q1 - 1.5 * (q3 - q1)) / 100 AS lower_fence,
    (q3 + 1.5 * (q3 - q1)) / 100 AS upper_fence,
    if(cents < q1, 'LOW', 'HIGH') AS side
FROM spread
WHERE cents NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
