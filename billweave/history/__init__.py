"""Change tracking: incremental loads from a change feed, and snapshot comparisons."""
