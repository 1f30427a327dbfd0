-- uses: valued_candles
SELECT (3 - grouping(month) - grouping(exchange) - grouping(market))::INTEGER AS depth,
       month, exchange, market, count(*) AS candle_count,
       count(*) - count(base_vol_usd) AS unpriced, coalesce(sum(base_vol_usd), 0) AS usd_volume
FROM (SELECT date_trunc('month', time_open)::DATE AS month, name AS exchange, market, base_vol_usd
      FROM valued_candles JOIN exchanges USING (exchange_id))
GROUP BY ROLLUP (month, exchange, market)
HAVING count(*) > 0
