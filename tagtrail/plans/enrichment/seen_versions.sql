-- Every lookup row that names a product, with the tags that it saw: null if the product was not live.
-- uses: parsed_events, product_version_history
SELECT e.log_partition, e.log_offset, e.record_ts, e.log_date, e.session_id, e.customer_id,
       coalesce(e.event_time, '') AS event_time, e.product_id,
       CASE WHEN v.valid_to IS NULL OR e.record_ts < v.valid_to THEN v.tags END AS tags
FROM (FROM parsed_events WHERE kind = 'lookup_product' AND product_id IS NOT NULL) e
ASOF LEFT JOIN product_version_history v ON e.product_id = v.product_id AND e.record_ts >= v.valid_from
