"""Queries on the demand for tags and products."""
