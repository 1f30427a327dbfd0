-- uses: daily_usd_volume, stream_candle_upserts
WITH merged AS (
    SELECT name AS market, time_open, split_part(base, '.', 1) AS root,
           base_volume / nullif(base_factor, 0) AS base_vol
    FROM stream_candle_upserts
    JOIN markets USING (market_id) LEFT JOIN market_config USING (market_id)
), calendar AS (
    SELECT DISTINCT time FROM asset_metrics
    WHERE asset IN (SELECT root FROM merged)
      AND time >= (SELECT date_trunc('day', min(time_open)) FROM stream_candle_upserts)
), rebuilt AS (
    SELECT time_open::DATE AS day, market,
           coalesce(sum(base_vol * price_usd) FILTER (NOT isnan(base_vol * price_usd)), 0)
               AS usd_volume
    FROM merged ASOF LEFT JOIN calendar c ON c.time <= time_open
    LEFT JOIN asset_metrics p ON p.asset = root AND p.time = c.time
    GROUP BY ALL
)
SELECT rebuilt.*, earlier.usd_volume AS usd_before
FROM rebuilt LEFT JOIN daily_usd_volume earlier USING (day, market)
