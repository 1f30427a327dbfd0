-- The market that takes the responses for each exchange name and pair.
SELECT e.name AS exchange, base, quote, max(market_id) AS market_id
FROM markets JOIN exchanges e USING (exchange_id) GROUP BY ALL
