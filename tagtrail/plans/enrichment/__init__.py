"""Queries that enrich lookups with product tags and audit dropped lookups."""
