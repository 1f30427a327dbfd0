-- uses: listed_markets
SELECT payload_id, pos, exchange_id, name, base, quote, market_id
FROM listed_markets LEFT JOIN markets USING (exchange_id, name, base, quote)
