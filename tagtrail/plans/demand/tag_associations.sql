-- uses: enriched_lookups, lookup_tags
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS holders,
           (SELECT count(DISTINCT nullif(session_id, '')) FROM enriched_lookups) AS total
    FROM (SELECT DISTINCT session_id, tag FROM lookup_tags WHERE session_id <> '')
)
SELECT a.tag, b.tag AS other_tag, count(*) AS sessions, count(*) / a.holders AS confidence,
       count(*) / a.holders * a.total / b.holders AS lift
FROM held a JOIN held b ON a.session_id = b.session_id AND a.tag <> b.tag
GROUP BY a.tag, b.tag, a.holders, b.holders, a.total
HAVING 100 * count(*) >= a.total
