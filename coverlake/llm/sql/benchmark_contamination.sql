WITH texts AS (
    SELECT
        doc_id,
        item_id,
        is_item,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT doc_id, text, false AS is_item FROM documents
        UNION ALL BY NAME
        SELECT CAST(item_id AS VARCHAR) AS item_id, text, true AS is_item FROM benchmark
    )
),
widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
),
placed AS (
    SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS start
    FROM (SELECT *, len(words) AS n_words, row_number() OVER () AS text_number FROM texts)
),
followed AS (
    SELECT *, list(word) OVER ahead AS next_words
    FROM placed
    WINDOW ahead AS (PARTITION BY text_number ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
passages AS (
    SELECT doc_id, item_id, is_item, start, width, next_words[:width] AS passage
    FROM followed
    JOIN widths ON len(next_words) >= width AND (NOT is_item OR width = least(n_words, 10))
),
hit_words AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.start, doc.start + doc.width)) AS place
    FROM (FROM passages WHERE NOT is_item) AS doc
    JOIN (FROM passages WHERE is_item) AS item USING (passage)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list_distinct(list(item_id))) AS ids
    FROM hit_words
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(places, 0) AS n_hit,
    coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    places IS NOT NULL AS contaminated
FROM texts
LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
