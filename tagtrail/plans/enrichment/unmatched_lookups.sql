-- uses: parsed_events, enrich_sessions, dated_changes
SELECT DISTINCT e.log_partition, e.log_offset, e.record_ts, e.product_id,
       CASE WHEN e.product_id IS NULL THEN 'no_product_id' WHEN c.valid_from IS NULL THEN 'unknown_product'
            WHEN c.valid_from > e.record_ts THEN 'not_yet_published' ELSE 'deleted' END AS reason
FROM (FROM parsed_events ANTI JOIN enrich_sessions USING (log_partition, log_offset)) e
LEFT JOIN (FROM dated_changes WHERE number = 1) c ON c.record_key = e.product_id
WHERE kind = 'lookup_product'
