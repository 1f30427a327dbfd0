-- uses: best_quotes
SELECT market_id, time_open, count(*) AS snapshots, avg(spread_bps) AS mean_spread_bps,
       arg_max(mid, snapshot_ts) AS last_mid, close,
       count(*) FILTER (bid::HUGEINT + ask NOT BETWEEN 2 * low::HUGEINT AND 2 * high::HUGEINT)
           AS outside_range
FROM candles JOIN best_quotes USING (market_id)
WHERE bid < ask AND time_open <= snapshot_ts AND snapshot_ts < time_close
GROUP BY ALL
