-- uses: dated_changes
SELECT log_partition, log_offset, record_ts, record_key, is_tombstone, product_id, tags
FROM (SELECT *, valid_from > '2025-03-24 00:00:00+00' AS is_recent FROM dated_changes)
QUALIFY is_recent OR (number = max(number) OVER (PARTITION BY record_key, is_recent) AND NOT is_tombstone)
