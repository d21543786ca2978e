-- Messages whose value is not a valid UTF-8 JSON object, with the first problem found.
WITH m AS (SELECT DISTINCT topic, "partition", "offset", value FROM claim_messages),
     d AS (SELECT *, try(decode(value)) AS text FROM m),
     j AS (SELECT *, CASE WHEN text IS NOT NULL THEN json_valid(text) END AS ok FROM d)
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN text IS NULL THEN 'invalid_utf8'
            WHEN NOT ok THEN 'not_json'
            WHEN json_type(text::JSON) <> 'OBJECT' THEN 'not_object' END AS problem
FROM j
WHERE value IS NULL OR text IS NULL OR NOT ok OR json_type(text::JSON) <> 'OBJECT'
