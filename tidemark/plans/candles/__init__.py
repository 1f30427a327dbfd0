"""Time series built from the stored candles."""
