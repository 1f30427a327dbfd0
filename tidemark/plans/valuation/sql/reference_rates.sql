WITH closes AS (
    SELECT base, quote, time_open::DATE AS day, exchange_id, close,
           sum(base_volume) OVER (PARTITION BY base, quote, day ORDER BY close) AS so_far,
           sum(base_volume) OVER (PARTITION BY base, quote, day) AS total
    FROM candles JOIN markets USING (market_id) WHERE close > 0 AND base_volume > 0
)
SELECT base, quote, day, min(close) FILTER (2 * so_far >= total) AS reference_rate,
       min(close) AS lowest_close, max(close) AS highest_close,
       count(DISTINCT exchange_id) AS exchange_count, max(total)::DECIMAL(38, 0) AS total_volume
FROM closes GROUP BY ALL
