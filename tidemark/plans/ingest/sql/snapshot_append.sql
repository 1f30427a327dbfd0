-- uses: parse_utc_timestamp
SELECT market_id, snapshot_ts, side, rate, qty FROM parse_utc_timestamp WHERE COLUMNS(*) IS NOT NULL
