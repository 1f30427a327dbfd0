SELECT split_part(base, '.', 1) AS asset, min(time_open) AS first_time, max(time_open) AS last_time
FROM candles JOIN markets USING (market_id) GROUP BY ALL
