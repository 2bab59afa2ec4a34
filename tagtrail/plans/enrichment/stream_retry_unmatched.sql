-- uses: seen_versions, dated_changes
SELECT l.log_partition, l.log_offset, l.session_id, l.product_id,
       if(c.number IS NULL, 'expired', 'rescued') AS outcome, c.valid_from AS rescued_ts,
       CASE WHEN c.number IS NOT NULL THEN coalesce(c.tags, []) END AS tags
FROM (SELECT DISTINCT * FROM seen_versions WHERE tags IS NULL) l
LEFT JOIN (FROM dated_changes WHERE NOT is_tombstone) c
    ON c.record_key = l.product_id AND epoch_us(c.valid_from) - epoch_us(l.record_ts) BETWEEN 1 AND 86400000000
QUALIFY row_number() OVER (PARTITION BY l.log_partition, l.log_offset ORDER BY c.number) = 1
