-- uses: parsed_events
SELECT kind AS route, log_partition, log_offset, record_key, customer_id, event_type, event_time, metadata
FROM parsed_events
WHERE kind IN ('lookup_product', 'search', 'add_to_cart', 'purchase', 'sign_in')
