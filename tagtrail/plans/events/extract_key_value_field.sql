-- uses: parsed_events
SELECT log_partition, log_offset, product_pair AS value FROM parsed_events WHERE product_pair IS NOT NULL
