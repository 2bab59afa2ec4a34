"""Operational queries on the session log's offsets, downstream copies and consumers."""
