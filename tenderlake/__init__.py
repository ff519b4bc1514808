"""Procurement-notice analytics on Spark.

Raw notices (paged search responses, message streams, stored JSON documents)
flow through a raw Bronze store, a flat deduplicated Silver table and five
state-level Gold aggregates. Every step is a DataFrame function, shared by the
batch jobs in :mod:`tenderlake.plans` and the Structured Streaming jobs in
:mod:`tenderlake.streaming`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "schemas"]
