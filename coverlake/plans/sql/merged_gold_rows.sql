SELECT
    * EXCLUDE (first_run, last_run),
    first_run AS created_at,
    nullif(last_run, first_run) AS updated_at
FROM {{last_run_per_key}}
