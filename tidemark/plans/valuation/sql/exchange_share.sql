-- uses: scaled_candles
WITH volumes AS (
    SELECT date_trunc('month', time_open)::DATE AS month, base_root, quote_root, exchange_id,
           sum(base_vol) AS base_vol
    FROM scaled_candles WHERE base_volume > 0 AND base_factor > 0 GROUP BY ALL
), shares AS (
    SELECT *, base_vol / sum(base_vol) OVER (PARTITION BY month, base_root, quote_root) AS share
    FROM volumes
)
SELECT *, sum(share * share) OVER (PARTITION BY month, base_root, quote_root) AS concentration
FROM shares
