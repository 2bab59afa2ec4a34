"""Shared test data builders and pure-Python reference implementations."""
