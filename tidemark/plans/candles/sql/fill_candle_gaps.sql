WITH volumes AS (
    SELECT market_id, time_open::DATE AS day, sum(base_volume) AS volume FROM candles GROUP BY ALL
), closes AS (
    SELECT market_id, time_open::DATE AS close_day, arg_max(close, time_open) AS close
    FROM candles WHERE close > 0 GROUP BY ALL
), days AS (
    SELECT market_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM volumes GROUP BY market_id
)
SELECT d.market_id, day, volume IS NULL AS filled,
       coalesce(volume, 0)::DECIMAL(38, 0) AS base_volume, close,
       (day - close_day)::INTEGER AS stale_days
FROM (FROM days LEFT JOIN volumes USING (market_id, day)) d
ASOF LEFT JOIN closes c ON c.market_id = d.market_id AND close_day <= day
