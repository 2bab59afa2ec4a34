-- uses: parsed_events
SELECT log_partition, log_offset, record_ts, product_id, session_id, customer_id, event_time
FROM parsed_events
WHERE kind = 'lookup_product' AND product_id IS NOT NULL
