-- uses: enrich_sessions
WITH requests AS (SELECT record_key FROM session_events WHERE is_tombstone AND record_key <> ''),
archive AS (
    SELECT DISTINCT log_partition, log_offset, make_timestamp(epoch_us(record_ts))::DATE AS log_date,
           (customer_id IN (FROM requests) OR record_key IN (FROM requests)) IS NOT TRUE AS stays
    FROM session_events
),
enriched AS (SELECT DISTINCT log_partition, log_offset, true AS is_enriched FROM enrich_sessions)
SELECT log_date, count(*) AS archived_before, count(*) FILTER (stays) AS archived_after,
       count(is_enriched) AS enriched_before, count(is_enriched) FILTER (stays) AS enriched_after
FROM archive LEFT JOIN enriched USING (log_partition, log_offset)
GROUP BY ALL
