-- uses: hourly_offers
SELECT hour, base, quote, buy.market_id AS buy_market_id, sell.market_id AS sell_market_id,
       buy.ask, sell.bid, (sell.bid - buy.ask) / buy.ask * 10000 AS gain_bps
FROM hourly_offers buy JOIN hourly_offers sell USING (hour, base, quote)
WHERE buy.exchange_id != sell.exchange_id AND sell.bid > buy.ask
QUALIFY row_number() OVER (PARTITION BY hour, base, quote
                           ORDER BY sell.bid - buy.ask DESC, buy.market_id, sell.market_id) = 1
