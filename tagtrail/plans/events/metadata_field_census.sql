-- uses: parsed_events
WITH records AS (
    SELECT log_partition, log_offset, record_ts, text,
           coalesce(kind = 'lookup_product' AND product_id IS NULL, false) AS is_lost
    FROM parsed_events
), named AS (
    SELECT * EXCLUDE (text), 'json' AS form,
           unnest(regexp_extract_all(text, '"([A-Za-z_][A-Za-z0-9_]*)"[\t-\r ]*:', 1)) AS field_name
    FROM records
    UNION
    SELECT * EXCLUDE (text), 'pair',
           lower(unnest(regexp_extract_all(text, '(?:^|[&;,\t-\r ])([A-Za-z_][A-Za-z0-9_]*)[\t-\r ]*[:=]', 1)))
    FROM records
)
SELECT form, field_name, count(*) AS records, count(*) FILTER (is_lost) AS lost_lookups,
       min(record_ts) AS first_seen, max(record_ts) AS last_seen
FROM named
GROUP BY ALL
