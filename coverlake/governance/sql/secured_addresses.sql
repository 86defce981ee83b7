SELECT DISTINCT user_name, address.*
FROM {{customer_readers}} JOIN {{gold_addresses}} AS address USING (customer_id)
