FROM {{silver_policies}}
