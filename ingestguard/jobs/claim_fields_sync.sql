-- Claim fields whose current cell disagrees with the claim's latest message on 'claims.ingest'.
WITH m AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM claim_messages WHERE topic = 'claims.ingest'),
     d AS (SELECT *, try(decode(value)) AS t FROM m),
     j AS (SELECT *, t::JSON AS doc FROM d WHERE t IS NOT NULL AND json_valid(t) AND json_type(t::JSON) = 'OBJECT'),
     latest AS (SELECT doc ->> '$.claim_id' AS claim_id, arg_max(doc, ("timestamp", "partition", "offset")) AS doc
                FROM j WHERE json_type(doc, '$.claim_id') = 'VARCHAR' GROUP BY 1),
     f AS (SELECT unnest(['policy_no', 'people_id', 'claim_date', 'incident_type', 'amount', 'currency', 'status', 'adjuster']) AS field),
     w AS (SELECT claim_id, field, json_type(doc, '$.' || field) AS kind, doc ->> ('$.' || field) AS text FROM latest, f),
     wanted AS (SELECT claim_id, field, kind <> 'VARCHAR' AS is_number,
                       CASE WHEN kind IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN text END AS text FROM w),
     cells AS (SELECT row_key, qualifier, arg_max_null(value, (ts, seq)) AS value, true AS stored FROM claim_cells
               WHERE table_name = 'claims_by_field' AND family = 'd'::BLOB GROUP BY ALL),
     both_sides AS (SELECT wanted.*, stored, value, coalesce(octet_length(value), 0) = 0 AS is_empty, try(decode(value)) AS stored_text
                    FROM wanted LEFT JOIN cells ON row_key = encode(claim_id) AND qualifier = encode(field)),
     judged AS (SELECT claim_id, field, CASE
                    WHEN text IS NULL THEN CASE WHEN NOT is_empty THEN 'surplus' END
                    WHEN stored IS NULL THEN 'missing'
                    WHEN encode(text) = value THEN NULL
                    WHEN is_number AND regexp_full_match(stored_text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                         AND try_cast(stored_text AS DOUBLE) = try_cast(text AS DOUBLE) THEN NULL
                    WHEN is_empty THEN 'empty'
                    ELSE 'outdated' END AS problem FROM both_sides)
SELECT claim_id, field, problem FROM judged WHERE problem IS NOT NULL
