-- uses: valued_candles
WITH weekly AS (
    SELECT date_trunc('week', time_open)::DATE AS week, market_id, market,
           sum(base_vol_usd) AS usd_volume
    FROM valued_candles GROUP BY ALL HAVING usd_volume > 0
)
SELECT w.week,
       (row_number() OVER (PARTITION BY w.week ORDER BY w.usd_volume DESC, w.market_id))::INTEGER
           AS place,
       w.market_id, w.market, w.usd_volume,
       w.usd_volume / sum(w.usd_volume) OVER (PARTITION BY w.week) AS share,
       earlier.usd_volume AS previous_usd_volume
FROM weekly w
LEFT JOIN weekly earlier ON earlier.market_id = w.market_id AND earlier.week = w.week - 7
QUALIFY place <= 10
