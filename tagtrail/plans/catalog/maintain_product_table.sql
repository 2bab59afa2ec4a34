SELECT record_key AS product_id, is_tombstone AS is_deleted,
       CASE WHEN NOT is_tombstone THEN coalesce(tags, []) END AS tags, log_partition, log_offset, record_ts
FROM product_changes
WHERE record_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
