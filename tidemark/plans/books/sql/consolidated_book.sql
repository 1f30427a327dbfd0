-- uses: best_quotes, price_levels
SELECT *, (row_number() OVER (PARTITION BY day, base, quote, side
                              ORDER BY if(side = 'buy', -rate, rate)))::INTEGER AS place
FROM (SELECT snapshot_ts::DATE AS day, base, quote, side, rate, sum(qty) AS qty,
             count(DISTINCT exchange_id) AS exchange_count
      FROM price_levels
      JOIN best_quotes USING (market_id, snapshot_ts) JOIN markets USING (market_id)
      WHERE next_ts::DATE IS DISTINCT FROM snapshot_ts::DATE
      GROUP BY ALL)
