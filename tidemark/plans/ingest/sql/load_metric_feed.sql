-- uses: normalize_timezone
WITH usable AS (
    SELECT *, TRY_CAST(trim(value_text) AS DOUBLE) AS value
    FROM metric_feed JOIN (SELECT DISTINCT feed_id, time FROM normalize_timezone) USING (feed_id)
    WHERE asset IS NOT NULL AND time IS NOT NULL AND metric IN ('price_usd', 'supply', 'tx_count')
      AND regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY asset, time, metric
                               ORDER BY received_at DESC, feed_id DESC) = 1
), stored AS (
    SELECT asset, time, if(isnan(price_usd), NULL, price_usd) AS price_usd,
           if(isnan(supply), NULL, supply) AS supply,
           if(isnan(tx_count), NULL, tx_count) AS tx_count
    FROM asset_metrics
)
SELECT asset, time,
       coalesce(max(value) FILTER (metric = 'price_usd'), max(price_usd)) AS price_usd,
       coalesce(max(value) FILTER (metric = 'supply'), max(supply)) AS supply,
       coalesce(max(value) FILTER (metric = 'tx_count'), max(tx_count)) AS tx_count
FROM (FROM stored UNION ALL BY NAME FROM usable)
GROUP BY asset, time
