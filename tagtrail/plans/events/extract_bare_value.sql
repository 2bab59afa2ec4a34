-- uses: parsed_events
SELECT log_partition, log_offset, bare AS value FROM parsed_events WHERE bare IS NOT NULL
