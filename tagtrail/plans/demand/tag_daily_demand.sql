-- uses: lookup_tags
SELECT log_date, tag, count(*) AS lookups, count(DISTINCT nullif(session_id, '')) AS sessions,
       count(DISTINCT product_id) AS products
FROM lookup_tags
GROUP BY ALL
