-- uses: enrich_sessions
SELECT DISTINCT *, if(record_ts < '2025-03-17 00:00:00+00', 1, 2) AS first_run FROM enrich_sessions
