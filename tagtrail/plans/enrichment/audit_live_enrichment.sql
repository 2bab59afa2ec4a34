-- uses: enrich_late_events_stream, enrich_sessions
SELECT make_timestamp(epoch_us(record_ts))::DATE AS log_date,
       count(*) FILTER (live.tags IS NULL) AS missing, count(*) FILTER (replay.tags IS NULL) AS surplus,
       count(*) FILTER (live.tags IS NOT NULL AND replay.tags IS NOT NULL) AS other_tags
FROM (SELECT DISTINCT * FROM enrich_late_events_stream) live
FULL JOIN (SELECT DISTINCT * FROM enrich_sessions) replay USING (log_partition, log_offset, record_ts)
WHERE live.tags IS DISTINCT FROM replay.tags
GROUP BY ALL
