-- uses: candle_entries, live_markets
SELECT market_id, time_open, time_close, base_volume, quote_volume, high, low, open, close,
       fetched_at
FROM (FROM candles
      UNION ALL BY NAME
      FROM candle_entries JOIN live_markets USING (exchange, base, quote) WHERE period = '24h')
QUALIFY row_number() OVER (PARTITION BY market_id, time_open
                           ORDER BY fetched_at DESC, payload_id DESC NULLS LAST, pos DESC) = 1
