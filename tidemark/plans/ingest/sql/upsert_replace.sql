-- uses: enforce_not_null
SELECT * EXCLUDE (row_id, batch_id)
FROM (FROM candles
      UNION ALL BY NAME
      FROM staged_candles
      WHERE batch_id IN (SELECT batch_id FROM enforce_not_null WHERE replace_allowed))
QUALIFY row_number() OVER (PARTITION BY market_id, time_open ORDER BY row_id DESC NULLS LAST) = 1
