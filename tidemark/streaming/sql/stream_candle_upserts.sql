-- uses: complete_staged_candles
SELECT * EXCLUDE (row_id, batch_id)
FROM (FROM candles UNION ALL BY NAME FROM complete_staged_candles)
QUALIFY row_number() OVER (PARTITION BY market_id, time_open
                           ORDER BY fetched_at DESC, row_id DESC NULLS LAST) = 1
