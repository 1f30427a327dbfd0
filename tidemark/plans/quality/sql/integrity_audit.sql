SELECT 'markets_without_exchange' AS problem, exchange_id AS ref_id, count(*) AS row_count
FROM markets ANTI JOIN exchanges USING (exchange_id) GROUP BY exchange_id
UNION ALL
SELECT 'config_without_market', market_id, count(*)
FROM market_config ANTI JOIN markets USING (market_id) GROUP BY market_id
UNION ALL
SELECT 'books_without_market', market_id, count(*)
FROM books ANTI JOIN markets USING (market_id) GROUP BY market_id
UNION ALL
SELECT 'candles_without_market', market_id, count(*)
FROM candles ANTI JOIN markets USING (market_id) GROUP BY market_id
UNION ALL
SELECT 'market_without_config', market_id, 1 FROM markets ANTI JOIN market_config USING (market_id)
UNION ALL
SELECT 'market_without_data', market_id, 1
FROM markets ANTI JOIN books USING (market_id) ANTI JOIN candles USING (market_id)
UNION ALL
SELECT 'shadowed_market', market_id, 1 FROM markets
QUALIFY market_id < max(market_id) OVER (PARTITION BY exchange_id, base, quote)
