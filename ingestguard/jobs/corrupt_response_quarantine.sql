-- Responses whose body yields no claim record and is not the empty array, with the reason.
WITH r AS (
  SELECT response_id, url, http_status, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body::JSON END AS doc
  FROM claim_responses),
k AS (
  SELECT *,
    CASE
      WHEN body IS NULL THEN 0
      WHEN json_type(doc) = 'ARRAY' THEN
        len(list_filter(CAST(json_extract(doc, '$[*]') AS JSON[]), lambda e: json_type(e) = 'OBJECT'))
      WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.data') = 'ARRAY' THEN
        len(list_filter(CAST(json_extract(doc, '$.data[*]') AS JSON[]), lambda e: json_type(e) = 'OBJECT'))
      WHEN json_type(doc) = 'OBJECT' THEN 1
      WHEN doc IS NOT NULL THEN 0
      ELSE len(list_filter(string_split_regex(body, '\r?\n'),
                           lambda l: CASE WHEN json_valid(l) THEN json_type(l::JSON) = 'OBJECT' ELSE false END))
    END AS n_records,
    coalesce(json_type(doc) = 'ARRAY' AND json_array_length(doc) = 0, false) AS empty_array
  FROM r)
SELECT response_id, url, http_status,
       CASE WHEN body IS NULL THEN 'null_body'
            WHEN trim(body, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty'
            WHEN doc IS NULL THEN 'not_json'
            ELSE 'no_records' END AS reason
FROM k
WHERE body IS NULL OR (n_records = 0 AND NOT empty_array)
