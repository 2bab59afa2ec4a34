-- uses: rekey_by_product, dated_changes
SELECT l.log_partition, l.log_offset, l.product_id,
       count(*) FILTER (c.valid_from <= l.record_ts) AS changes_before,
       count(*) FILTER (c.valid_from > l.record_ts) AS changes_after,
       bool_or(c.is_tombstone) AS near_delete
FROM (SELECT DISTINCT * FROM rekey_by_product) l
JOIN dated_changes c
    ON c.record_key = l.product_id AND abs(epoch_us(c.valid_from) - epoch_us(l.record_ts)) <= 300000000
GROUP BY ALL
