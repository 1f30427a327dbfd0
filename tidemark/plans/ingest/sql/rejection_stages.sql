-- Each refused payload with the stage that refuses it.
-- uses: parsed_payloads, sound_configs, sound_books, sound_candles, live_markets
WITH sound AS (
    SELECT payload_id FROM sound_configs
    UNION ALL SELECT payload_id FROM sound_books
    UNION ALL SELECT payload_id FROM sound_candles
), staged AS (
    SELECT payload_id, exchange, kind, base, quote, fetched_at,
           CASE WHEN doc IS NULL OR json_type(doc) = 'NULL' THEN 'response'
                WHEN kind NOT IN ('config', 'orderbook', 'candles') THEN 'kind'
                WHEN payload_id NOT IN (FROM sound) THEN 'body'
                WHEN exchange NOT IN (SELECT name FROM exchanges) THEN 'exchange'
                WHEN kind != 'config' AND market_id IS NULL THEN 'market' END AS stage
    FROM parsed_payloads LEFT JOIN live_markets USING (exchange, base, quote)
)
FROM staged WHERE stage IS NOT NULL
