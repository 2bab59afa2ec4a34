-- Streams that arrive in time order give what the batch replay gives.
-- uses: enrich_sessions
SELECT * FROM enrich_sessions
