-- uses: parsed_events
SELECT log_partition, log_offset, session_id, product_id FROM parsed_events
