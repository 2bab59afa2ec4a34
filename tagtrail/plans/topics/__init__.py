"""Queries that decode, encode and validate binary topics."""
