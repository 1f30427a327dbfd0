-- uses: complete_staged_candles, usable_prices
WITH newest AS (
    SELECT name, time_open, split_part(base, '.', 1) AS root,
           base_volume / if(base_factor > 0, base_factor, NULL) AS base_vol
    FROM complete_staged_candles
    JOIN markets USING (market_id) LEFT JOIN market_config USING (market_id)
    QUALIFY row_number() OVER (PARTITION BY market_id, time_open
                               ORDER BY fetched_at DESC, row_id DESC) = 1
)
SELECT time_open::DATE AS day, name AS market, count(*) AS candle_count,
       coalesce(sum(base_vol * price_usd), 0) AS usd_volume
FROM newest ASOF LEFT JOIN usable_prices ON asset = root AND price_time <= time_open
GROUP BY ALL
