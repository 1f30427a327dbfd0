-- uses: valued_candles
SELECT market_id, time_open, base_vol, price_usd, base_vol_usd FROM valued_candles
