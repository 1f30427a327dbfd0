-- uses: complete_staged_candles
SELECT * EXCLUDE (row_id, batch_id)
FROM complete_staged_candles ANTI JOIN candles USING (market_id, time_open)
QUALIFY row_number() OVER (PARTITION BY market_id, time_open ORDER BY row_id) = 1
