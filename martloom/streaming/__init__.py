"""Streaming jobs that incrementally update warehouse tables as files arrive.

Late rows must never be dropped, so no watermark could evict entries from Spark's state store. State
is stored in sorted Parquet logs instead, where each micro-batch looks up only the ids it references.
A batch writes only the rows it changes, under its own batch id, so retries are idempotent. Results
therefore don't depend on arrival order, batching or restarts.
"""
