WITH trades AS (FROM candles JOIN markets USING (market_id) WHERE base_volume > 0),
captures AS (
    SELECT DISTINCT exchange_id, market_id, snapshot_ts FROM books JOIN markets USING (market_id)
)
SELECT name AS exchange,
       (SELECT count(*) FROM markets WHERE exchange_id = e.exchange_id) AS market_count,
       (SELECT count(*) FROM markets JOIN market_config USING (market_id)
        WHERE exchange_id = e.exchange_id) AS configured,
       (SELECT count(DISTINCT market_id) FROM trades WHERE exchange_id = e.exchange_id) AS traded,
       (SELECT count(DISTINCT market_id) FROM trades
        WHERE exchange_id = e.exchange_id AND time_open >= '2024-02-25') AS traded_since,
       (SELECT count(*) FROM captures WHERE exchange_id = e.exchange_id) AS snapshots,
       (SELECT max(snapshot_ts) FROM captures WHERE exchange_id = e.exchange_id) AS last_snapshot
FROM exchanges e
