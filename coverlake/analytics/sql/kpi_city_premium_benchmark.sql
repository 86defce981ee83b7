SELECT DISTINCT ON (state, city)
    state,
    city,
    count(*) OVER (PARTITION BY state, city) AS policy_count,
    avg(annual_premium) OVER (PARTITION BY state, city) AS city_avg,
    avg(annual_premium) OVER (PARTITION BY state) AS state_avg,
    avg(annual_premium) OVER () AS overall_avg,
    city_avg / state_avg AS index_to_state,
    city_avg / overall_avg AS index_to_overall
FROM {{policies_full}}
