SELECT market_id, snapshot_ts, rate, qty FROM books
WHERE side = 'sell' AND snapshot_ts::DATE IN ('2024-02-27', '2024-02-28')
