"""Data quality audits for the stored tables and the collector."""
