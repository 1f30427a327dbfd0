-- uses: candle_view, valued_candles
SELECT candle_view.*, price_time, base_vol_usd
FROM candle_view JOIN valued_candles USING (market_id, time_open)
