-- uses: best_quotes
SELECT market_id, snapshot_ts, bid, ask FROM best_quotes WHERE next_ts IS NULL
