-- The documents that are one JSON object in which no object repeats a member name.
SELECT *
FROM (
    SELECT * REPLACE (if(json_valid(raw_data), raw_data, NULL) AS raw_data) FROM raw_claim_documents
) AS document
WHERE json_type(raw_data) = 'OBJECT'
    AND (SELECT count(*) = count(DISTINCT (parent, key)) FROM json_tree(document.raw_data))
