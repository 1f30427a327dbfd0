-- The total live quantity at each side and rate of each snapshot.
SELECT market_id, snapshot_ts, side, rate, sum(DISTINCT qty)::DECIMAL(38, 0) AS qty
FROM books WHERE side IN ('buy', 'sell') AND rate > 0 AND qty > 0 GROUP BY ALL
