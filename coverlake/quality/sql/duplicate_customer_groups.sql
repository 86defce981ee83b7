WITH RECURSIVE holdings AS (
    SELECT DISTINCT
        customer_id,
        unnest([if(is_ssn_valid, ssn, NULL), if(is_email_valid, email, NULL)]) AS identifier
    FROM {{silver_policies}}
    WHERE customer_id <> ''
),
personal AS (SELECT * FROM holdings QUALIFY count(*) OVER (PARTITION BY identifier) <= 20),
reach AS (
    SELECT customer_id, customer_id AS reached FROM holdings
    UNION
    SELECT reach.customer_id, other.customer_id
    FROM reach
    JOIN personal AS own ON own.customer_id = reached
    JOIN personal AS other USING (identifier)
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
