"""Structured Streaming jobs that incrementally update the tables in a store.

These jobs don't use watermarks, because restated candles and late requests must be processed
however old they are. Spark may retry a micro-batch after a failure, so all batch writes are
idempotent. Checkpoints are saved inside the store, alongside the tables they belong to.
"""
