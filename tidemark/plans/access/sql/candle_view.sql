-- uses: scaled_candles
SELECT market_id, name AS exchange, market, time_open, time_close, base_vol, quote_vol,
       high, low, open, close, base_asset
FROM scaled_candles LEFT JOIN exchanges USING (exchange_id)
