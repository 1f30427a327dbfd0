WITH falls AS (
    SELECT market_id, time_open, close,
           max(close) OVER (PARTITION BY market_id ORDER BY time_open) AS peak
    FROM candles WHERE close > 0
), troughs AS (
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY close / peak, time_open) = 1
)
SELECT market_id, 1 - t.close / t.peak AS drawdown,
       min(f.time_open) FILTER (t.close < t.peak AND f.close = t.peak) AS peak_at,
       if(t.close < t.peak, t.time_open, NULL) AS trough_at,
       min(f.time_open) FILTER (t.close < t.peak AND f.close >= t.peak
                                AND f.time_open > t.time_open) AS recovered_at
FROM troughs t JOIN falls f USING (market_id) GROUP BY ALL
