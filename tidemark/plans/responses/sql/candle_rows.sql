-- uses: candle_entries
SELECT * EXCLUDE (fetched_at) FROM candle_entries
