-- uses: market_entries, candle_entries
WITH listed AS (
    SELECT exchange, name, base, quote, min((fetched_at, payload_id, pos)) AS first_seen,
           arg_max(base_factor, (fetched_at, payload_id, pos)) AS base_factor
    FROM market_entries GROUP BY ALL
), live AS (
    FROM listed
    QUALIFY row_number() OVER (PARTITION BY exchange, base, quote ORDER BY first_seen DESC) = 1
), newest AS (
    SELECT name, time_open, split_part(base, '.', 1) AS root,
           base_volume / nullif(base_factor, 0) AS base_vol
    FROM candle_entries JOIN live USING (exchange, base, quote) WHERE period = '24h'
    QUALIFY row_number() OVER (PARTITION BY exchange, base, quote, time_open
                               ORDER BY fetched_at DESC, payload_id DESC, pos DESC) = 1
), calendar AS (
    SELECT DISTINCT time FROM asset_metrics
    WHERE asset IN (SELECT root FROM newest)
      AND time >= (SELECT date_trunc('day', min(time_open)) FROM newest)
)
SELECT time_open::DATE AS day, name AS market,
       coalesce(sum(if(isnan(base_vol * price_usd), NULL, base_vol * price_usd)), 0) AS usd_volume
FROM newest ASOF LEFT JOIN calendar c ON c.time <= time_open
LEFT JOIN asset_metrics p ON p.asset = root AND p.time = c.time
GROUP BY ALL
