-- uses: parsed_payloads
SELECT payload_id, exchange, kind, fetched_at, status, strlen(body) AS body_bytes,
       CASE WHEN doc IS NULL THEN 'response error'
            WHEN json_type(doc) = 'NULL' THEN 'no data returned' ELSE 'ok' END AS outcome
FROM parsed_payloads
