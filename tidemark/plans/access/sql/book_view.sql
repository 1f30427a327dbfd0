SELECT market_id, e.name AS exchange, m.name AS market, snapshot_ts, side, rate, qty,
       base AS base_asset, quote AS quote_asset
FROM books LEFT JOIN markets m USING (market_id) LEFT JOIN exchanges e USING (exchange_id)
