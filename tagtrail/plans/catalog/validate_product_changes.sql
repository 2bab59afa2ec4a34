WITH judged AS (
    SELECT log_partition, log_offset, record_key, [
        if(record_key IS NULL, 'null_key', NULL),
        if(NOT is_tombstone AND (product_id IS NULL OR tags IS NULL OR list_count(tags) < len(tags)),
           'null_field', NULL),
        if(NOT is_tombstone AND record_key <> product_id, 'key_mismatch', NULL),
        if(record_key IS NOT NULL AND record_ts < max(record_ts) OVER in_log, 'back_dated', NULL),
        if(record_key IS NOT NULL AND log_partition <> lag(log_partition) OVER in_log, 'moved_partition', NULL),
        if(record_key IS NOT NULL AND is_tombstone AND lag(is_tombstone, 1, true) OVER in_log, 'idle_delete', NULL)
    ] AS issues
    FROM (SELECT DISTINCT * FROM product_changes)
    WINDOW in_log AS (PARTITION BY record_key ORDER BY log_offset, log_partition)
)
SELECT log_partition, log_offset, unnest(list_distinct(issues)) AS issue, record_key FROM judged
