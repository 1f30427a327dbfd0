-- uses: scaled_candles
WITH needs AS (
    SELECT base_root AS asset, market_id, time_open::DATE AS day,
           coalesce(NOT isnan(price_usd), false) AS priced
    FROM scaled_candles
    LEFT JOIN asset_metrics p ON p.asset = base_root AND p.time = date_trunc('day', time_open)
    WHERE market IS NOT NULL
)
SELECT asset, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT market_id) AS market_count, count(DISTINCT day) AS needed_days,
       count(DISTINCT day) FILTER (priced) AS priced_days,
       min(day) FILTER (NOT priced) AS first_unpriced
FROM needs GROUP BY asset
