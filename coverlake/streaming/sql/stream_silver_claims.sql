SELECT * REPLACE (false AS is_duplicate) FROM {{silver_claims}}
