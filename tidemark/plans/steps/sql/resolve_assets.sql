-- uses: market_entries
SELECT payload_id, pos, base_id, base, base_factor, quote_id, quote, quote_factor
FROM market_entries
