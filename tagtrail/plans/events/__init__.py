"""Queries that read, filter and validate session events."""
