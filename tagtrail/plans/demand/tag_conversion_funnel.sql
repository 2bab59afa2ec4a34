-- uses: parsed_events, enriched_lookups
WITH interests AS (
    SELECT session_id, product_id, record_ts, tags
    FROM enriched_lookups
    WHERE session_id <> ''
    QUALIFY row_number() OVER (PARTITION BY session_id, product_id ORDER BY record_ts, log_partition, log_offset) = 1
), with_cart AS (
    SELECT i.*, (SELECT min(c.record_ts) FROM parsed_events c
                 WHERE c.kind = 'add_to_cart' AND c.session_id = i.session_id AND c.product_id = i.product_id
                   AND c.record_ts >= i.record_ts) AS cart_ts
    FROM interests i
), with_purchase AS (
    SELECT i.*, EXISTS (SELECT 1 FROM parsed_events p
                        WHERE p.kind = 'purchase' AND p.session_id = i.session_id AND p.product_id = i.product_id
                          AND p.record_ts >= i.cart_ts) AS is_bought
    FROM with_cart i
)
SELECT tag, count(*) AS interests, count(cart_ts) AS carted, count(*) FILTER (is_bought) AS purchased,
       count(*) FILTER (is_bought) / count(*) AS conversion
FROM (SELECT *, unnest(list_distinct(tags)) AS tag FROM with_purchase)
GROUP BY tag
