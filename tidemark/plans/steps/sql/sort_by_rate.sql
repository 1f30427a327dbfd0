SELECT * FROM books ORDER BY market_id, snapshot_ts, rate, side, qty
