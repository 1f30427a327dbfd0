-- uses: scaled_candles
SELECT time_open::DATE AS day, market, coalesce(sum(base_vol), 0) AS base_vol
FROM scaled_candles WHERE market IS NOT NULL GROUP BY ALL
