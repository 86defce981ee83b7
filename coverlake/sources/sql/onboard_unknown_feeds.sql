SELECT
    feed_name, file_count, table_schema, rows_loaded, rows_rejected,
    (rows_loaded * column_count - value_count)::BIGINT AS null_cells
FROM (
    SELECT
        feed_name,
        string_agg(column_name || ' ' || data_type, ', ' ORDER BY column_name) AS table_schema,
        count(*) AS column_count,
        sum(value_count) AS value_count
    FROM {{infer_csv_schema}}
    GROUP BY ALL
)
JOIN (
    SELECT
        feed_name,
        count(DISTINCT file_name) AS file_count,
        count(fields) FILTER (line_no <> 1) AS rows_loaded,
        count(*) - count(fields) AS rows_rejected
    FROM {{parsed_feed_lines}}
    GROUP BY ALL
) USING (feed_name)
