-- uses: rekey_by_product
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY record_ts, log_partition, log_offset) AS number
    FROM rekey_by_product
    WHERE customer_id <> ''
), last_views AS (
    SELECT customer_id, product_id, max(number) AS number, max(record_ts) AS record_ts FROM numbered GROUP BY ALL
)
SELECT customer_id, list(product_id ORDER BY number DESC)[1:10] AS recent_products, max(record_ts) AS last_ts
FROM last_views
GROUP BY customer_id
