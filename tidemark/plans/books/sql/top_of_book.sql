-- uses: best_quotes, price_levels
SELECT market_id, snapshot_ts, bid, ask,
       max(qty) FILTER (side = 'buy' AND rate = bid) AS bid_qty,
       max(qty) FILTER (side = 'sell' AND rate = ask) AS ask_qty,
       CASE WHEN bid IS NULL AND ask IS NULL THEN 'empty'
            WHEN bid IS NULL OR ask IS NULL THEN 'one_sided'
            WHEN bid >= ask THEN 'crossed' ELSE 'quoted' END AS state,
       mid, spread_bps
FROM best_quotes LEFT JOIN price_levels USING (market_id, snapshot_ts) GROUP BY ALL
