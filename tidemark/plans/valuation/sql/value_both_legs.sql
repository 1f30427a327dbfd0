-- uses: valued_candles
WITH quote_calendar AS (
    SELECT DISTINCT time AS quote_price_time FROM asset_metrics
    WHERE asset IN (SELECT quote_root FROM valued_candles WHERE market IS NOT NULL)
      AND time >= (SELECT date_trunc('day', min(time_open)) FROM candles)
)
SELECT market_id, time_open, base_asset, quote_asset, base_vol, quote_vol,
       price_time AS base_price_time, quote_price_time, base_vol_usd,
       if(isnan(quote_vol * p.price_usd), NULL, quote_vol * p.price_usd) AS quote_vol_usd,
       if(base_vol_usd > 0 AND quote_vol_usd > 0, quote_vol_usd / base_vol_usd, NULL) AS leg_ratio
FROM valued_candles ASOF LEFT JOIN quote_calendar ON quote_price_time <= time_open
LEFT JOIN asset_metrics p ON p.asset = quote_root AND p.time = quote_price_time
