-- uses: best_quotes
SELECT market_id, date_trunc('hour', snapshot_ts) AS hour, arg_min(mid, snapshot_ts) AS open_mid,
       max(mid) AS high_mid, min(mid) AS low_mid, arg_max(mid, snapshot_ts) AS close_mid,
       count(*) AS snapshots
FROM best_quotes WHERE bid < ask GROUP BY ALL
