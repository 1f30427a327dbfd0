-- uses: market_entries
SELECT * EXCLUDE (base_id, quote_id) FROM market_entries
