-- The non-blank rows of "lines" with their fields, which are null if the quoting is broken.
SELECT
    *,
    CASE WHEN line_text || ',' SIMILAR TO '(("([^"]|"")*"|[^",][^,]*|),)+' THEN [
        if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
    ] END AS fields
FROM lines
WHERE trim(line_text, ' ') <> ''
