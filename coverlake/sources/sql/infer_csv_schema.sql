WITH parsed AS {{parsed_feed_lines}},
records AS (SELECT * FROM parsed WHERE line_no <> 1 AND fields IS NOT NULL),
headings AS (
    SELECT feed_name, file_name, lower(trim(heading, ' ')) AS column_name, min(place) AS place
    FROM (
        SELECT *, unnest(fields) AS heading, generate_subscripts(fields, 1) AS place
        FROM parsed
        WHERE line_no = 1
    )
    WHERE column_name <> ''
    GROUP BY ALL
),
cells AS (
    SELECT feed_name, column_name, fields[place] AS cell
    FROM headings LEFT JOIN records USING (feed_name, file_name)
)
SELECT
    *,
    value_count < (SELECT count(*) FROM records WHERE feed_name = typed.feed_name) AS is_nullable
FROM {{typed_columns}} AS typed
