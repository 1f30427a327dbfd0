-- Each market's last quoted snapshot of each hour.
-- uses: best_quotes
SELECT *, date_trunc('hour', snapshot_ts) AS hour
FROM best_quotes JOIN markets USING (market_id) WHERE bid < ask
QUALIFY row_number() OVER (PARTITION BY market_id, hour ORDER BY snapshot_ts DESC) = 1
