SELECT
    agent_id,
    count(*) AS customer_count,
    count(*) FILTER (NOT is_valid_email) AS invalid_email,
    count(*) FILTER (NOT is_valid_phone) AS invalid_phone,
    count(*) FILTER (NOT is_valid_zip) AS invalid_zip,
    count(*) FILTER (false IN (is_valid_email, is_valid_phone, is_valid_zip)) AS invalid_any,
    invalid_any / customer_count AS invalid_share
FROM (
    SELECT DISTINCT ON (agent_id, customer_id) *
    FROM {{validated_policies}}
    WHERE agent_id <> ''
    ORDER BY _loaded_at DESC, _row_number DESC, _source_file DESC
)
GROUP BY agent_id
