"""Individual steps of the ingest and valuation jobs, runnable in isolation for debugging."""
