-- uses: product_version_history
WITH sets AS (
    SELECT product_id, valid_from, coalesce(valid_to, 'infinity') AS valid_to, list_sort(list_distinct(tags)) AS tags
    FROM product_version_history
), earlier AS (
    SELECT product_id, tags AS old_tags FROM sets
    WHERE valid_from <= '2025-03-10 00:00:00+00' AND valid_to > '2025-03-10 00:00:00+00'
), later AS (
    SELECT product_id, tags AS new_tags FROM sets
    WHERE valid_from <= '2025-03-24 00:00:00+00' AND valid_to > '2025-03-24 00:00:00+00'
)
SELECT product_id,
       CASE WHEN old_tags IS NULL THEN 'added' WHEN new_tags IS NULL THEN 'removed' ELSE 'retagged' END AS change_kind,
       [tag FOR tag IN coalesce(new_tags, []) IF NOT list_contains(coalesce(old_tags, []), tag)] AS tags_added,
       [tag FOR tag IN coalesce(old_tags, []) IF NOT list_contains(coalesce(new_tags, []), tag)] AS tags_removed
FROM earlier FULL JOIN later USING (product_id)
WHERE old_tags IS DISTINCT FROM new_tags
