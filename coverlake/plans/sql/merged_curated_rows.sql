SELECT * EXCLUDE (first_run, last_run), first_run AS _created_at, last_run AS _updated_at
FROM {{last_run_per_key}}
