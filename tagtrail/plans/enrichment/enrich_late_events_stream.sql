-- uses: rekey_by_product, product_version_history
WITH arrivals AS (
    SELECT DISTINCT log_partition, log_offset,
           max(record_ts) OVER (PARTITION BY log_partition ORDER BY log_offset) AS arrival_ts
    FROM session_events
)
SELECT l.log_partition, l.log_offset, record_ts, arrival_ts, session_id, coalesce(event_time, '') AS event_time,
       l.product_id, tags
FROM (FROM rekey_by_product JOIN arrivals USING (log_partition, log_offset)) l
ASOF JOIN product_version_history v ON l.product_id = v.product_id AND arrival_ts >= valid_from
WHERE valid_to IS NULL OR arrival_ts < valid_to
