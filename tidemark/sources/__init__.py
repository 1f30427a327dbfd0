"""Data sources and sinks: landed response files, response bodies and the Parquet store."""
