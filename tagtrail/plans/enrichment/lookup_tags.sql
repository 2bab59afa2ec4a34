-- One row for each enriched lookup and each of its distinct tags.
-- uses: enriched_lookups
SELECT * EXCLUDE (tags), unnest(list_distinct(tags)) AS tag FROM enriched_lookups
