-- Lengths are written as varints of up to four bytes, which holds for strings below 128 MiB.
WITH judged AS (
    SELECT *, CASE WHEN is_tombstone THEN 'tombstone'
                   WHEN customer_id || event_type || event_time || metadata IS NULL THEN 'rejected'
                   ELSE 'encoded' END AS status
    FROM session_events
)
SELECT log_partition, log_offset, record_key, status,
       CASE WHEN status = 'encoded' THEN '0000000002' || array_to_string([
           array_to_string([
               printf('%02x', (2 * strlen(field) >> shift) % 128 + if(2 * strlen(field) >> shift >= 128, 128, 0))
               FOR shift IN [0, 7, 14, 21] IF shift = 0 OR 2 * strlen(field) >> shift > 0
           ], '') || lower(hex(field))
           FOR field IN [customer_id, event_type, event_time, metadata]
       ], '') END AS value_hex
FROM judged
