-- uses: valued_candles
SELECT market_id, time_open, price_time FROM valued_candles
