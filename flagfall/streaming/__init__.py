"""Streaming queries that incrementally update tables as files arrive.

No query uses a watermark: trips arrive months late, and a single future-dated trip would advance the watermark
past all valid ones. Progress is checkpointed alongside the tables, and every sink is idempotent under batch
replay, so a query can be stopped and restarted at any time.
"""
