-- uses: scaled_candles, usable_prices
WITH ratios AS (
    SELECT market_id, date_trunc('month', time_open)::DATE AS month,
           close / 1e8 * base_factor / quote_factor * q.price_usd / b.price_usd AS ratio
    FROM scaled_candles
    JOIN usable_prices b ON b.asset = base_root AND b.price_time = date_trunc('day', time_open)
    JOIN usable_prices q ON q.asset = quote_root AND q.price_time = b.price_time
    WHERE close > 0 AND base_volume > 0 AND base_factor > 0 AND quote_factor > 0
)
SELECT market_id, month, count(*) AS candle_count, avg(ratio) AS mean_ratio,
       min(ratio) AS min_ratio, max(ratio) AS max_ratio
FROM ratios GROUP BY ALL
