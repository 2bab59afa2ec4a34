-- uses: parsed_events, enriched_lookups
WITH records AS (
    SELECT log_partition, log_offset, make_timestamp(epoch_us(record_ts))::DATE AS log_date, is_tombstone,
           count(*) AS copies
    FROM session_events
    GROUP BY ALL
), staged AS (
    SELECT r.log_date, copies,
           CASE WHEN r.is_tombstone THEN 1 WHEN p.kind IS DISTINCT FROM 'lookup_product' THEN 2
                WHEN p.product_id IS NULL THEN 3 WHEN e.tags IS NULL THEN 4 ELSE 5 END AS stage
    FROM records r
    LEFT JOIN (SELECT DISTINCT * FROM parsed_events) p USING (log_partition, log_offset)
    LEFT JOIN enriched_lookups e USING (log_partition, log_offset)
)
SELECT log_date, sum(copies)::BIGINT AS rows_read, sum(copies - 1)::BIGINT AS redelivered,
       count(*) FILTER (stage = 1) AS tombstones, count(*) FILTER (stage = 2) AS other_types,
       count(*) FILTER (stage = 3) AS no_product_id, count(*) FILTER (stage = 4) AS no_live_product,
       count(*) FILTER (stage = 5) AS enriched
FROM staged
GROUP BY log_date
