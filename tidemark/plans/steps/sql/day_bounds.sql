SELECT min(time_open)::DATE AS first_day, max(time_open)::DATE AS last_day FROM candles
