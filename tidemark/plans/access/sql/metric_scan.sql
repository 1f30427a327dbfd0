SELECT asset, time AS date, if(isnan(price_usd), NULL, price_usd) AS value FROM asset_metrics
WHERE asset IN ('velk', 'orun', 'tazu', 'pegu') AND time::DATE BETWEEN '2023-09-02' AND '2024-02-29'
