-- Candles with their market, its factors and their volumes in units.
SELECT c.*, m.exchange_id, m.name AS market, m.base AS base_asset, m.quote AS quote_asset,
       split_part(m.base, '.', 1) AS base_root, split_part(m.quote, '.', 1) AS quote_root,
       base_factor, quote_factor, base_volume / nullif(base_factor, 0) AS base_vol,
       quote_volume / nullif(quote_factor, 0) AS quote_vol
FROM candles c
LEFT JOIN markets m ON m.market_id = c.market_id
LEFT JOIN market_config r ON r.market_id = m.market_id
