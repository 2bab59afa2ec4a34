-- uses: rekey_by_product, current_products
WITH viewed AS (
    SELECT product_id, count(*) AS views, bool_or(record_ts >= '2025-03-24 00:00:00+00') AS is_active
    FROM (SELECT DISTINCT * FROM rekey_by_product)
    GROUP BY product_id
)
SELECT tag, count(*) AS products, coalesce(sum(views), 0)::BIGINT AS lookups,
       count(*) FILTER (views IS NULL) AS never_viewed, count(*) FILTER (is_active IS NOT TRUE) AS idle
FROM (SELECT product_id, unnest(list_distinct(tags)) AS tag FROM current_products) LEFT JOIN viewed USING (product_id)
GROUP BY tag
