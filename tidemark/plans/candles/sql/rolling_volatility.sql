WITH moves AS (
    SELECT market_id, time_open, close,
           ln(close / lag(close) OVER (PARTITION BY market_id ORDER BY time_open)) AS log_return
    FROM candles WHERE close > 0
)
SELECT market_id, time_open, log_return, avg(close) OVER recent AS mean_close,
       count(log_return) OVER recent AS return_count,
       stddev_samp(log_return) OVER recent * sqrt(365) AS volatility
FROM moves
WINDOW recent AS (PARTITION BY market_id ORDER BY epoch_us(time_open)
                  RANGE BETWEEN 30 * 86400000000 - 1 PRECEDING AND CURRENT ROW)
