-- uses: rekey_by_product
WITH rates AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id ORDER BY epoch_us(record_ts)
                             RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS rate
    FROM (SELECT DISTINCT * FROM rekey_by_product WHERE customer_id <> '')
)
SELECT customer_id, count(*) AS lookups, count(DISTINCT product_id) AS products, max(rate) AS peak_rate,
       first(record_ts ORDER BY rate DESC, record_ts) AS peak_ts, max(rate) >= 30 AS is_automated
FROM rates
GROUP BY customer_id
