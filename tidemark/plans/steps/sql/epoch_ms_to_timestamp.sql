-- uses: candle_entries
SELECT payload_id, pos, time_open, time_close FROM candle_entries
