-- uses: sound_books, live_markets
SELECT payload_id, exchange_id, market_id, fetched_at AS snapshot_ts
FROM sound_books
LEFT JOIN live_markets USING (exchange, base, quote) LEFT JOIN exchanges ON name = exchange
