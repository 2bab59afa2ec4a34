"""Models trained on enriched lookups."""
