-- uses: best_quotes, price_levels
WITH earlier AS (
    SELECT market_id, next_ts AS snapshot_ts, side, rate, qty
    FROM price_levels JOIN best_quotes USING (market_id, snapshot_ts) WHERE next_ts IS NOT NULL
)
SELECT market_id, snapshot_ts, side, rate,
       coalesce(earlier.qty, 0) AS qty_before, coalesce(later.qty, 0) AS qty_after,
       CASE WHEN earlier.qty IS NULL THEN 'added' WHEN later.qty IS NULL THEN 'removed'
            ELSE 'resized' END AS change
FROM earlier FULL JOIN price_levels later USING (market_id, snapshot_ts, side, rate)
WHERE earlier.qty IS DISTINCT FROM later.qty
