SELECT log_partition, log_offset, record_ts, record_key, customer_id, event_type, event_time, metadata
FROM (SELECT DISTINCT * FROM session_events WHERE NOT is_tombstone)
WINDOW copies AS (PARTITION BY record_key, customer_id, event_type, event_time, metadata
                  ORDER BY record_ts, log_partition, log_offset)
QUALIFY coalesce(epoch_us(record_ts) - epoch_us(lag(record_ts) OVER copies) > 600000000, true)
