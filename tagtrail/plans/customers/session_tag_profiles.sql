-- uses: enriched_lookups, lookup_tags
WITH spans AS (
    SELECT session_id, min(record_ts) AS first_ts, max(record_ts) AS last_ts, count(*) AS lookups,
           count(DISTINCT product_id) AS products,
           first(product_id ORDER BY record_ts, log_partition, log_offset) AS first_product,
           last(product_id ORDER BY record_ts, log_partition, log_offset) AS last_product
    FROM enriched_lookups
    WHERE session_id <> ''
    GROUP BY session_id
), favourites AS (
    SELECT session_id, list(tag ORDER BY carried DESC, tag) AS tags
    FROM (SELECT session_id, tag, count(*) AS carried FROM lookup_tags GROUP BY ALL)
    GROUP BY session_id
)
SELECT spans.*, coalesce(len(tags), 0) AS distinct_tags, coalesce(tags[1:5], []) AS top_tags
FROM spans LEFT JOIN favourites USING (session_id)
