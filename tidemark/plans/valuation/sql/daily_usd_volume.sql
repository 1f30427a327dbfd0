-- uses: valued_candles
SELECT time_open::DATE AS day, market, coalesce(sum(base_vol_usd), 0) AS usd_volume
FROM valued_candles WHERE market IS NOT NULL GROUP BY ALL
