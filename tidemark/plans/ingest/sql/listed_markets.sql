-- The market entries of stored exchanges.
-- uses: market_entries
SELECT e.exchange_id, m.* FROM market_entries m JOIN exchanges e ON e.name = m.exchange
