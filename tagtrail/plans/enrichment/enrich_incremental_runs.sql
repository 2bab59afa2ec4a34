-- uses: enriched_lookups
SELECT log_date, 1 + (log_date >= '2025-03-12')::INT + (log_date >= '2025-03-24')::INT AS run_number,
       count(*) AS lookups, count(DISTINCT product_id) AS products, count(DISTINCT session_id) AS sessions,
       sum(len(tags))::BIGINT AS tag_entries
FROM enriched_lookups
GROUP BY log_date
