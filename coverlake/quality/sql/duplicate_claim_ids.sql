SELECT *, count(*) AS cnt
FROM (
    SELECT unnest(['RAW', 'SILVER']) AS layer, unnest([claim_id, trim(claim_id, ' ')]) AS claim_id
    FROM raw_claims
)
GROUP BY ALL
HAVING cnt > 1
