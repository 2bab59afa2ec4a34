-- uses: dated_changes
SELECT record_key AS product_id, valid_from, valid_to, coalesce(tags, []) AS tags, log_offset
FROM dated_changes
WHERE NOT is_tombstone AND valid_to IS DISTINCT FROM valid_from
