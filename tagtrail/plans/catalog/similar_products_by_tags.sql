-- uses: current_products
WITH carried AS (
    SELECT product_id, list_unique(tags) AS size, unnest(list_distinct(tags)) AS tag FROM current_products
)
SELECT a.product_id, b.product_id AS other_product_id, count(*)::INT AS shared_tags,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM carried a JOIN carried b ON a.tag = b.tag AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
