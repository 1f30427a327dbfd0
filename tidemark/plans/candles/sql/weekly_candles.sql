SELECT market_id, date_trunc('week', time_open)::DATE AS week, count(*) AS candle_count,
       sum(base_volume)::DECIMAL(38, 0) AS base_volume,
       sum(quote_volume)::DECIMAL(38, 0) AS quote_volume,
       arg_min(open, time_open) FILTER (traded) AS open, max(high) FILTER (traded) AS high,
       min(low) FILTER (traded) AS low, arg_max(close, time_open) FILTER (traded) AS close
FROM (SELECT *, least(base_volume, open, high, low, close) > 0 AS traded FROM candles)
GROUP BY ALL
