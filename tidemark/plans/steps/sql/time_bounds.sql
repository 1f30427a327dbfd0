SELECT min(time_open) AS first_time, max(time_open) AS last_time FROM candles
