"""Ingestion of API responses, staged batches and vendor data into the store."""
