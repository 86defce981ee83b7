SELECT
    customer_id,
    viewer,
    CASE
        WHEN viewer = 'MANAGER' OR ssn IS NULL THEN ssn
        ELSE '***-**-' || if(viewer = 'AGENT', right(ssn, 4), '****')
    END AS ssn,
    CASE
        WHEN viewer IN ('MANAGER', 'OWNER') THEN email
        ELSE email[1] || '****' || if(contains(email, '@'), '@' || split(email, '@')[-1], '')
    END AS email,
    CASE
        WHEN viewer IN ('MANAGER', 'OWNER') OR phone IS NULL THEN phone
        WHEN viewer = 'AGENT' AND len(parts) >= 3 THEN parts[1] || ' **** ' || parts[-1]
        ELSE repeat('*', 10)
    END AS phone
FROM (
    SELECT
        *,
        regexp_extract_all(phone, '[^ ]+') AS parts,
        unnest(['MANAGER', 'AGENT', 'OWNER', 'OTHER_CUSTOMER']) AS viewer
    FROM {{gold_customers}}
)
