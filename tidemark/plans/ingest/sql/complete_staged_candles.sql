-- The staged candles without any null, each once.
SELECT DISTINCT * FROM staged_candles WHERE COLUMNS(*) IS NOT NULL
