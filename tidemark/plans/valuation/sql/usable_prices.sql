-- The positive, finite prices.
SELECT asset, time AS price_time, price_usd FROM asset_metrics
WHERE price_usd > 0 AND isfinite(price_usd)
