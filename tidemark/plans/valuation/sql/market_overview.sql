-- uses: valued_candles, best_quotes
WITH closes AS (
    SELECT market_id, time_open, close FROM candles WHERE close > 0
), latest AS (
    SELECT market_id, arg_max(close, time_open) AS close,
           max(time_open) - INTERVAL 7 DAY AS week_before
    FROM closes GROUP BY market_id
), change AS (
    SELECT l.market_id, l.close, l.close / c.close AS ratio_7d
    FROM latest l ASOF LEFT JOIN closes c ON c.market_id = l.market_id AND time_open <= week_before
), volumes AS (
    SELECT market_id, sum(base_vol_usd) FILTER (age < 1) AS usd_1d,
           sum(base_vol_usd) FILTER (age < 7) AS usd_7d,
           sum(base_vol_usd) FILTER (age < 30) AS usd_30d
    FROM (SELECT *, max(time_open::DATE) OVER () - time_open::DATE AS age FROM valued_candles)
    GROUP BY market_id
)
SELECT market_id, e.name AS exchange, m.name AS market,
       if(base_factor > 0 AND quote_factor > 0, close / 1e8 * base_factor / quote_factor, NULL)
           AS last_price,
       ratio_7d, coalesce(usd_1d, 0) AS usd_1d, coalesce(usd_7d, 0) AS usd_7d,
       coalesce(usd_30d, 0) AS usd_30d, snapshot_ts, spread_bps
FROM markets m
LEFT JOIN exchanges e USING (exchange_id)
LEFT JOIN market_config USING (market_id)
LEFT JOIN change USING (market_id)
LEFT JOIN volumes USING (market_id)
LEFT JOIN (FROM best_quotes WHERE next_ts IS NULL) USING (market_id)
