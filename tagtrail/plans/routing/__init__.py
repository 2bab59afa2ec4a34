"""Queries that route lookups to another topic."""
