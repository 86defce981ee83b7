SELECT DISTINCT ON (claim_id) * EXCLUDE (is_duplicate, load_order)
FROM {{storable_claim_rows}}
ORDER BY load_order DESC
