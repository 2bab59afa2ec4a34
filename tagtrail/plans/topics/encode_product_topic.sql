-- Every piece of a record is a number and then some text: a length and a string, or a count and nothing.
WITH judged AS (
    SELECT *,
           CASE WHEN is_tombstone THEN 'tombstone'
                WHEN product_id IS NULL OR list_count(tags) < len(tags) THEN 'rejected'
                ELSE 'encoded' END AS status,
           list_concat(
               [{'zigzag': 2 * strlen(product_id), 'text': product_id}],
               CASE WHEN len(tags) > 0 THEN [{'zigzag': 2 * len(tags), 'text': ''}] END,
               [{'zigzag': 2 * strlen(tag), 'text': tag} FOR tag IN tags],
               [{'zigzag': 0, 'text': ''}]
           ) AS pieces
    FROM product_changes
)
SELECT log_partition, log_offset, record_key, status,
       CASE WHEN status = 'encoded' THEN '0000000001' || array_to_string([
           array_to_string([
               printf('%02x', (piece['zigzag'] >> shift) % 128 + if(piece['zigzag'] >> shift >= 128, 128, 0))
               FOR shift IN [0, 7, 14, 21] IF shift = 0 OR piece['zigzag'] >> shift > 0
           ], '') || lower(hex(piece['text']))
           FOR piece IN pieces
       ], '') END AS value_hex
FROM judged
