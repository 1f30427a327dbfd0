-- uses: valued_candles
SELECT time_open, market_id, market, base_vol, base_vol_usd FROM valued_candles
ORDER BY time_open, market_id
