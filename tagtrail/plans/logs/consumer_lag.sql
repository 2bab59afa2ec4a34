WITH bounds AS (
    SELECT log_partition, min(log_offset) AS low, max(log_offset) + 1 AS high,
           (SELECT list(DISTINCT consumer_group) FROM offset_commits) AS consumer_groups
    FROM session_events
    GROUP BY log_partition
), positions AS (
    SELECT consumer_group, log_partition, next_offset
    FROM offset_commits
    QUALIFY row_number() OVER (PARTITION BY consumer_group, log_partition ORDER BY commit_id DESC) = 1
), points AS (
    SELECT consumer_group, log_partition, next_offset AS committed,
           CASE WHEN next_offset IS NULL THEN 'none' WHEN next_offset BETWEEN low AND high THEN 'ok'
                ELSE 'out_of_range' END AS status,
           if(status = 'ok', next_offset, low) AS resume_at
    FROM (SELECT *, unnest(consumer_groups) AS consumer_group FROM bounds)
    LEFT JOIN positions USING (consumer_group, log_partition)
)
SELECT p.*, count(DISTINCT e.log_offset) AS pending_records, min(e.record_ts) AS oldest_pending_ts
FROM points p LEFT JOIN session_events e ON e.log_partition = p.log_partition AND e.log_offset >= p.resume_at
GROUP BY ALL
