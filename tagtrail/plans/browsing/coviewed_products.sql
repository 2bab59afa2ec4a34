-- uses: session_steps
WITH pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(DISTINCT a.session_id) AS sessions
    FROM (SELECT *, unnest(range(number - 5, number + 6)) AS near FROM session_steps) a
    JOIN session_steps b ON a.session_id = b.session_id AND b.number = a.near
    WHERE a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, other_product_id)::INT AS position,
       other_product_id, sessions
FROM pairs
QUALIFY position <= 10
