-- uses: parsed_events, rekey_by_product
SELECT l.log_partition, l.log_offset, l.record_ts, l.session_id, l.product_id,
       min(c.record_ts) AS cart_ts, count(c.record_ts) = 0 AS is_abandoned
FROM rekey_by_product l
LEFT JOIN (FROM parsed_events WHERE kind = 'add_to_cart') c
    ON c.session_id = l.session_id AND c.product_id = l.product_id
   AND epoch_us(c.record_ts) - epoch_us(l.record_ts) BETWEEN 0 AND 1800000000
WHERE l.session_id <> ''
GROUP BY ALL
