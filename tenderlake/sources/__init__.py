"""Sources and sinks: stored tables, raw-topic messages, recorded page responses, JSON files."""

from tenderlake.sources.tables import read_table

__all__ = ["read_table"]
