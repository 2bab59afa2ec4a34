"""Queries on customers and their sessions."""
