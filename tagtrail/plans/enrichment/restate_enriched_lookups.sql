-- uses: enrich_sessions, lookup_join
SELECT log_partition, log_offset, product_id,
       CASE WHEN s.tags IS NULL THEN 'insert' WHEN t.tags IS NULL THEN 'delete' ELSE 'update' END AS correction,
       s.tags AS old_tags, t.tags AS new_tags
FROM (SELECT DISTINCT * FROM enrich_sessions) s
FULL JOIN (SELECT DISTINCT * FROM lookup_join) t USING (log_partition, log_offset, product_id)
WHERE s.tags IS DISTINCT FROM t.tags
