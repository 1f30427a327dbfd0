-- uses: listed_markets
SELECT (SELECT coalesce(max(market_id), 0) FROM markets)
       + row_number() OVER (ORDER BY min((fetched_at, payload_id, pos))) AS market_id,
       exchange_id, name, base, quote
FROM listed_markets ANTI JOIN markets USING (exchange_id, name, base, quote)
GROUP BY exchange_id, name, base, quote
