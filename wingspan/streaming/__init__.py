"""Streaming and incremental merges into day-partitioned stored state."""
