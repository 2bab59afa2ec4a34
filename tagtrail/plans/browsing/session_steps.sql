-- The enriched lookups of each session, numbered in order.
-- uses: enriched_lookups
SELECT session_id, product_id, record_ts,
       row_number() OVER (PARTITION BY session_id ORDER BY record_ts, log_partition, log_offset) AS number
FROM enriched_lookups
WHERE session_id <> ''
