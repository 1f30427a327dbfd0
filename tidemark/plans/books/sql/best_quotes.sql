-- Every snapshot with its best rates, its number within the market and its successor's time.
SELECT *, CASE WHEN bid < ask THEN (bid::HUGEINT + ask) / 2 END AS mid,
       (ask - bid) / mid * 10000 AS spread_bps,
       row_number() OVER in_time AS number, lead(snapshot_ts) OVER in_time AS next_ts
FROM (SELECT market_id, snapshot_ts,
             max(rate) FILTER (side = 'buy' AND rate > 0 AND qty > 0) AS bid,
             min(rate) FILTER (side = 'sell' AND rate > 0 AND qty > 0) AS ask
      FROM books GROUP BY ALL)
WINDOW in_time AS (PARTITION BY market_id ORDER BY snapshot_ts)
