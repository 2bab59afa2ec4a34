-- uses: rekey_by_product, current_products
SELECT l.log_partition, l.log_offset, l.record_ts, session_id, coalesce(event_time, '') AS event_time, product_id, tags
FROM rekey_by_product l JOIN current_products USING (product_id)
