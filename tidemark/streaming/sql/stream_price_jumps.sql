-- uses: best_quotes
SELECT market_id, snapshot_ts, lag(snapshot_ts) OVER in_time AS previous_ts, mid,
       lag(mid) OVER in_time AS previous_mid, mid / previous_mid - 1 AS change
FROM (SELECT *, bid::HUGEINT + ask AS twice FROM best_quotes WHERE bid < ask)
WINDOW in_time AS (PARTITION BY market_id ORDER BY snapshot_ts)
QUALIFY abs(twice - lag(twice) OVER in_time) * 20 > lag(twice) OVER in_time
