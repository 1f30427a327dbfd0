WITH latest AS (
    SELECT market_id, exchange_id, name AS market,
           (SELECT last_updated FROM market_config WHERE market_id = m.market_id) AS last_config,
           (SELECT max(snapshot_ts) FROM books WHERE market_id = m.market_id) AS last_book,
           (SELECT max(fetched_at) FROM candles WHERE market_id = m.market_id) AS last_candles
    FROM markets m
)
SELECT *, concat_ws(',',
    if(last_config >= (SELECT max(last_updated) - INTERVAL 48 HOUR FROM market_config),
       NULL, 'config'),
    if(last_book >= (SELECT max(snapshot_ts) - INTERVAL 48 HOUR FROM books), NULL, 'book'),
    if(last_candles >= (SELECT max(fetched_at) - INTERVAL 48 HOUR FROM candles), NULL, 'candles')
) AS stale
FROM latest
