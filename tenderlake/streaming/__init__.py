"""Structured Streaming jobs: drain the raw topic into Silver, keep Gold current.

Each job reads its topic with ``readStream``, processes micro-batches in
``foreachBatch`` with writes that are idempotent per batch id, and relies on
the query checkpoint to commit progress only after those writes succeed. A run
with ``trigger(availableNow=True)`` drains everything new and stops, which is
how the daily run uses them; a long-running trigger works the same way.
"""
