-- uses: parsed_events
SELECT log_partition, log_offset, NULL::VARCHAR AS record_key, customer_id, event_type, event_time, metadata
FROM parsed_events
WHERE kind = 'lookup_product'
