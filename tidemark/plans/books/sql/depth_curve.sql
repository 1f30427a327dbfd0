-- uses: best_quotes, price_levels
SELECT market_id, side, rate, snapshot_ts, (row_number() OVER outwards)::INTEGER AS place, qty,
       sum(qty) OVER outwards AS cum_qty, sum(qty::DOUBLE * rate / 1e8) OVER outwards AS cum_quote
FROM price_levels JOIN best_quotes USING (market_id, snapshot_ts) WHERE next_ts IS NULL
WINDOW outwards AS (PARTITION BY market_id, side ORDER BY if(side = 'buy', -rate, rate))
