-- uses: register_exchanges, market_entries, sound_books, book_levels, candle_entries
WITH named AS (SELECT exchange_id, name AS exchange FROM register_exchanges),
listed AS (
    FROM market_entries JOIN named USING (exchange)
    QUALIFY row_number() OVER (PARTITION BY exchange_id, name, base, quote
                               ORDER BY fetched_at, payload_id, pos) = 1
), all_markets AS (
    FROM markets
    UNION ALL
    SELECT (SELECT coalesce(max(market_id), 0) FROM markets)
           + row_number() OVER (ORDER BY fetched_at, payload_id, pos),
           exchange_id, name, base, quote
    FROM listed ANTI JOIN markets USING (exchange_id, name, base, quote)
), configured AS (
    SELECT market_id FROM market_config
    UNION
    SELECT market_id FROM all_markets SEMI JOIN listed USING (exchange_id, name, base, quote)
), live AS (
    SELECT exchange, base, quote, max(market_id) AS market_id
    FROM all_markets JOIN named USING (exchange_id) GROUP BY ALL
), first_books AS (
    SELECT market_id, fetched_at AS snapshot_ts, min(payload_id) AS payload_id
    FROM sound_books JOIN live USING (exchange, base, quote) GROUP BY ALL
), all_books AS (
    SELECT market_id, qty FROM books
    UNION ALL
    SELECT market_id, qty
    FROM (FROM first_books ANTI JOIN books USING (market_id, snapshot_ts))
    JOIN book_levels USING (payload_id)
), all_candles AS (
    SELECT market_id, base_volume
    FROM (FROM candles
          UNION ALL BY NAME
          FROM candle_entries JOIN live USING (exchange, base, quote) WHERE period = '24h')
    QUALIFY row_number() OVER (PARTITION BY market_id, time_open
                               ORDER BY fetched_at DESC, payload_id DESC NULLS LAST, pos DESC) = 1
), all_rows AS (
    SELECT market_id, true AS is_market FROM all_markets
    UNION ALL BY NAME SELECT market_id, true AS is_config FROM configured
    UNION ALL BY NAME FROM all_books
    UNION ALL BY NAME FROM all_candles
)
SELECT exchange, count(is_market) AS market_rows, count(is_config) AS config_rows,
       count(qty) AS book_rows, count(base_volume) AS candle_rows,
       coalesce(sum(qty), 0)::DECIMAL(38, 0) AS total_qty,
       coalesce(sum(base_volume), 0)::DECIMAL(38, 0) AS total_base_volume
FROM named LEFT JOIN all_markets USING (exchange_id) LEFT JOIN all_rows USING (market_id)
GROUP BY exchange
