SELECT make_timestamp(epoch_us(record_ts))::DATE AS log_date, log_partition, count(*) AS records,
       count(*) FILTER (is_tombstone) AS tombstones, count(*) FILTER (record_key IS NULL) AS null_keys,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM (SELECT DISTINCT * FROM session_events)
GROUP BY ALL
