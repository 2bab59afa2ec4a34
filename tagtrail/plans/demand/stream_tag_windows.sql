-- uses: lookup_tags
WITH placed AS (
    SELECT tag, date_trunc('hour', make_timestamp(epoch_us(record_ts))) - to_hours(unnest([0, 1])) AS opens
    FROM lookup_tags
)
SELECT timezone('UTC', opens) AS window_start, timezone('UTC', opens + INTERVAL 2 HOURS) AS window_end, tag,
       count(*) AS lookups
FROM placed
GROUP BY opens, tag
