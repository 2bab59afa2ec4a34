-- The pace of the two logs does not matter.
-- uses: enrich_sessions
SELECT * FROM enrich_sessions
