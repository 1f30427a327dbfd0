-- uses: valued_candles
SELECT market_id, time_open, base_asset, base_vol, price_time, base_vol_usd FROM valued_candles
