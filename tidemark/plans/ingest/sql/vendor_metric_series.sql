-- uses: normalize_timezone
WITH fed AS (
    SELECT metric, asset, time, TRY_CAST(trim(value_text) AS DOUBLE) AS value
    FROM metric_feed JOIN (SELECT DISTINCT feed_id, time FROM normalize_timezone) USING (feed_id)
    WHERE asset IS NOT NULL AND metric IS NOT NULL AND time IS NOT NULL
      AND regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY metric, asset, time
                               ORDER BY received_at DESC, feed_id DESC) = 1
), cells AS (
    FROM asset_metrics UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (asset, time))))
)
SELECT *, 'feed' AS source FROM fed
UNION ALL
SELECT metric, asset, time, value, 'stored' FROM cells ANTI JOIN fed USING (metric, asset, time)
WHERE NOT isnan(value)
