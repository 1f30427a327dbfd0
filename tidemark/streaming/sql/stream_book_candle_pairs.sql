-- uses: distinct_requests
WITH fetches AS (FROM distinct_requests WHERE NOT failed AND base IS NOT NULL AND quote IS NOT NULL)
SELECT c.payload_id, c.exchange, c.base, c.quote, c.fetched_at,
       b.payload_id AS book_payload_id, b.fetched_at AS book_fetched_at
FROM fetches c LEFT JOIN fetches b
  ON b.kind = 'orderbook' AND b.exchange = c.exchange AND b.base = c.base AND b.quote = c.quote
 AND b.fetched_at BETWEEN c.fetched_at - INTERVAL 10 MINUTE AND c.fetched_at
WHERE c.kind = 'candles'
QUALIFY row_number() OVER (PARTITION BY c.payload_id
                           ORDER BY b.fetched_at DESC, b.payload_id DESC) = 1
