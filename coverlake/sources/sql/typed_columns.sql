-- The narrowest type that fits all cells of each column.
SELECT
    feed_name,
    column_name,
    CASE
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(cell SIMILAR TO '[+-]?\d{1,18}') THEN 'bigint'
        WHEN bool_and(cell SIMILAR TO '[+-]?\d+(\.\d+)?') THEN 'double'
        WHEN bool_or(cell IS NOT NULL AND try_cast(cell[:10] AS DATE) IS NULL) THEN 'string'
        WHEN bool_and(cell SIMILAR TO '\d{4}-\d\d-\d\d') THEN 'date'
        WHEN bool_and(cell SIMILAR TO '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN 'timestamp'
        ELSE 'string'
    END AS data_type,
    count(cell) AS value_count
FROM cells
GROUP BY feed_name, column_name
