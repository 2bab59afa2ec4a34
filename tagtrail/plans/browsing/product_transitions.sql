-- uses: session_steps
SELECT a.product_id AS from_product, b.product_id AS to_product, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS probability
FROM session_steps a JOIN session_steps b ON a.session_id = b.session_id AND b.number = a.number + 1
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id
