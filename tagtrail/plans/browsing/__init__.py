"""Queries on the products that are browsed together."""
