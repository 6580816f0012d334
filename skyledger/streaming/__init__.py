"""Structured Streaming jobs that keep a store up to date.

Readings can arrive weeks late or be refetched with different values, and all of them must be processed. An event-time
watermark would drop them, so batches are deduplicated against the keyed tables, reading only the affected dates.
Spark's state store is used only where state stays bounded, at one row per city.
Every batch is idempotent, which together with checkpointing gives exactly-once results across restarts.
"""
