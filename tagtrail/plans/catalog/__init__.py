"""Queries on the product changelog."""
