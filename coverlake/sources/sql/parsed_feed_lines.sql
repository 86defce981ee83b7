-- The non-blank lines of the feed files that have a readable header, null words made null.
WITH lines AS (SELECT * FROM feed_file_lines)
SELECT * REPLACE ([if(field IN ('\N', 'NULL', 'null', ''), NULL, field) FOR field IN fields] AS fields)
FROM {{split_csv_lines}} AS line
QUALIFY bool_or(line_no = 1 AND line.fields IS NOT NULL) OVER (PARTITION BY feed_name, file_name)
