-- uses: lookup_tags
WITH aged AS (
    SELECT *, ((SELECT epoch_us(max(record_ts)) FROM session_events) - epoch_us(record_ts)) / 86400e6 AS age_days
    FROM lookup_tags
    WHERE customer_id <> ''
)
SELECT customer_id, tag, count(*) AS lookups, sum(pow(0.5, age_days / 7)) AS affinity, max(record_ts) AS last_ts
FROM aged
GROUP BY ALL
