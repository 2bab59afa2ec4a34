-- uses: dated_changes
WITH carried AS (
    SELECT record_key, number, unnest(list_distinct(tags)) AS tag FROM dated_changes WHERE NOT is_tombstone
), inherited AS (
    SELECT record_key, number + 1 AS number, tag FROM carried
), differences AS (
    SELECT *, 'added' AS change_kind FROM (FROM carried EXCEPT FROM inherited)
    UNION ALL
    SELECT *, 'removed' FROM (FROM inherited EXCEPT FROM carried)
)
SELECT log_partition, log_offset, tag, change_kind, record_key AS product_id, record_ts
FROM differences JOIN dated_changes USING (record_key, number)
