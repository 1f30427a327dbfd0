-- uses: sound_books, live_markets, book_levels
WITH firsts AS (
    SELECT market_id, fetched_at AS snapshot_ts, min(payload_id) AS payload_id
    FROM sound_books JOIN live_markets USING (exchange, base, quote) GROUP BY ALL
)
SELECT market_id, snapshot_ts, side, rate, qty::BIGINT AS qty
FROM (FROM firsts ANTI JOIN books USING (market_id, snapshot_ts))
JOIN book_levels USING (payload_id)
