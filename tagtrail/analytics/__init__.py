"""Reports on demand, sessions and browsing, computed from enriched lookups."""
