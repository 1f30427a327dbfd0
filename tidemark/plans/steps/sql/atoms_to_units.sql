-- uses: scaled_candles
SELECT market_id, time_open, base_volume, base_factor, base_vol, quote_volume, quote_factor,
       quote_vol
FROM scaled_candles
