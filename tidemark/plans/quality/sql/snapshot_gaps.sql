-- uses: best_quotes
SELECT market_id, snapshot_ts AS gap_start, next_ts AS gap_end,
       epoch_us(next_ts) - epoch_us(snapshot_ts) AS gap_us,
       quantile_disc(gap_us, 0.5) OVER (PARTITION BY market_id) AS usual_us
FROM best_quotes QUALIFY gap_us > 3 * usual_us
