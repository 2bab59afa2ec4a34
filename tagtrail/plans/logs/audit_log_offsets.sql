WITH records AS (
    SELECT log_partition, log_offset, record_ts, count(*) AS copies FROM session_events GROUP BY ALL
), steps AS (
    SELECT *, log_offset - lag(log_offset) OVER in_log AS step,
           epoch_us(max(record_ts) OVER in_log) - epoch_us(record_ts) AS lateness
    FROM records
    WINDOW in_log AS (PARTITION BY log_partition ORDER BY log_offset)
)
SELECT log_partition, count(*) AS records, sum(copies - 1)::BIGINT AS redelivered,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       count(*) FILTER (step > 1) AS gaps, max(log_offset) - min(log_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (lateness > 60000000) AS late_records, max(lateness) // 1000 AS max_lateness_ms
FROM steps
GROUP BY log_partition
