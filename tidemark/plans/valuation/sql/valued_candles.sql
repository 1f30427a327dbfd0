-- Scaled candles, priced at the latest delivery of any of their assets.
-- uses: scaled_candles
WITH calendar AS (
    SELECT DISTINCT time AS price_time FROM asset_metrics
    WHERE asset IN (SELECT base_root FROM scaled_candles WHERE market IS NOT NULL)
      AND time >= (SELECT date_trunc('day', min(time_open)) FROM candles)
)
SELECT c.*, price_time, if(isnan(p.price_usd), NULL, p.price_usd) AS price_usd,
       if(isnan(base_vol * p.price_usd), NULL, base_vol * p.price_usd) AS base_vol_usd
FROM scaled_candles c ASOF LEFT JOIN calendar ON price_time <= time_open
LEFT JOIN asset_metrics p ON p.asset = base_root AND p.time = price_time
