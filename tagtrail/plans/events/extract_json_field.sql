-- uses: parsed_events
SELECT log_partition, log_offset, product_json AS value FROM parsed_events WHERE product_json IS NOT NULL
