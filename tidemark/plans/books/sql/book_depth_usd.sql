-- uses: best_quotes, price_levels, usable_prices
WITH near AS (
    SELECT market_id, snapshot_ts,
           sum(if(side = 'buy' AND rate::HUGEINT * 100 >= (bid::HUGEINT + ask) * 49, qty, 0))
               AS bid_qty,
           sum(if(side = 'sell' AND rate::HUGEINT * 100 <= (bid::HUGEINT + ask) * 51, qty, 0))
               AS ask_qty
    FROM best_quotes JOIN price_levels USING (market_id, snapshot_ts) WHERE bid < ask GROUP BY ALL
), labelled AS (
    SELECT near.*, split_part(base, '.', 1) AS root,
           if(base_factor > 0, base_factor, NULL) AS factor
    FROM near LEFT JOIN markets USING (market_id) LEFT JOIN market_config USING (market_id)
)
SELECT market_id, snapshot_ts, bid_qty, ask_qty, bid_qty::DOUBLE / factor * price_usd AS bid_usd,
       ask_qty::DOUBLE / factor * price_usd AS ask_usd
FROM labelled ASOF LEFT JOIN usable_prices ON asset = root AND price_time <= snapshot_ts
