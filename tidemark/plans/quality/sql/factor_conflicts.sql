WITH stated AS (
    SELECT base AS symbol, base_factor AS factor, market_id, exchange_id
    FROM markets JOIN market_config USING (market_id)
    UNION
    SELECT quote, quote_factor, market_id, exchange_id
    FROM markets JOIN market_config USING (market_id)
), factors AS (
    SELECT symbol, factor, count(DISTINCT exchange_id) AS exchange_count,
           count(DISTINCT market_id) AS market_count, count(time_open) AS candle_count
    FROM stated LEFT JOIN candles USING (market_id) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY symbol
              ORDER BY exchange_count DESC, market_count DESC, factor DESC) = 1 AS is_majority
FROM factors QUALIFY count(*) OVER (PARTITION BY symbol) > 1
