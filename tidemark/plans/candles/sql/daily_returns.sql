-- Each market's log return from one day's last close to the next day's.
WITH closes AS (
    SELECT market_id, time_open::DATE AS day, arg_max(close, time_open) AS close
    FROM candles WHERE close > 0 GROUP BY ALL
)
SELECT today.market_id, today.day, ln(today.close / earlier.close) AS value
FROM closes today
JOIN closes earlier ON earlier.market_id = today.market_id AND earlier.day = today.day - 1
