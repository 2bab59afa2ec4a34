-- uses: parsed_events
WITH positions AS (
    SELECT log_partition, next_offset
    FROM offset_commits
    WHERE consumer_group = 'keyed-router'
    QUALIFY row_number() OVER (PARTITION BY log_partition ORDER BY commit_id DESC) = 1
), starts AS (
    SELECT log_partition,
           CASE WHEN next_offset BETWEEN min(log_offset) AND max(log_offset) + 1 THEN next_offset
                ELSE min(log_offset) END AS resumed_at
    FROM session_events LEFT JOIN positions USING (log_partition)
    GROUP BY log_partition, next_offset
)
SELECT log_partition, log_offset, resumed_at, record_key, customer_id, event_type, event_time, metadata
FROM parsed_events JOIN starts USING (log_partition)
WHERE kind = 'lookup_product' AND log_offset >= resumed_at
