-- uses: best_quotes, price_levels
WITH sightings AS (
    SELECT *, number - row_number() OVER (PARTITION BY market_id, side, rate ORDER BY number) AS run
    FROM price_levels JOIN best_quotes USING (market_id, snapshot_ts)
)
SELECT market_id, side, rate, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen,
       arg_max_null(next_ts, snapshot_ts) AS gone_at, count(*) AS snapshots, max(qty) AS max_qty
FROM sightings GROUP BY market_id, side, rate, run
