"""Data sources and storage: schemas, topics, stored tables and scratch space."""
