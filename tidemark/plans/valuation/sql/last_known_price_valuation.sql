-- uses: scaled_candles, usable_prices
SELECT market_id, time_open, quote_asset, quote_vol, price_time,
       quote_vol * price_usd AS quote_vol_usd
FROM scaled_candles LEFT JOIN usable_prices
  ON asset = quote_root AND price_time BETWEEN time_open - INTERVAL 7 DAY AND time_open
QUALIFY row_number() OVER (PARTITION BY market_id, time_open ORDER BY price_time DESC) = 1
