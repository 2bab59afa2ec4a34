-- uses: seen_versions
SELECT log_partition, log_offset, record_ts, session_id, event_time, product_id, tags
FROM seen_versions
WHERE tags IS NOT NULL
