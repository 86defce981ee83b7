SELECT * EXCLUDE (latest), latest._loaded_at, latest._source_file, latest._row_number
FROM (
    SELECT
        COLUMNS('^[a-z]'),
        count(*) AS copies,
        max(struct_pack(_loaded_at, _row_number, _source_file)) AS latest
    FROM raw_policies
    GROUP BY ALL
)
