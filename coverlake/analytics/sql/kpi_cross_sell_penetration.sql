SELECT
    customer_id,
    count(*) AS policy_count,
    count(DISTINCT nullif(policy_type, '')) AS type_count,
    bool_or(policy_type = 'AUTO') IS TRUE AS has_auto,
    bool_or(policy_type = 'HOME') IS TRUE AS has_home,
    has_auto AND has_home AS has_auto_and_home,
    type_count >= 2 AS is_cross_sold,
    avg(is_cross_sold::INTEGER) OVER () AS portfolio_penetration
FROM {{curated_policies}}
GROUP BY customer_id
