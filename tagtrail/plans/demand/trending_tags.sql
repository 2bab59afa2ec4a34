-- uses: enriched_lookups, lookup_tags
WITH weekly AS (
    SELECT date_trunc('week', log_date)::DATE AS week_start, tag, count(*) AS lookups FROM lookup_tags GROUP BY ALL
), compared AS (
    SELECT w.*, coalesce(p.lookups, 0) AS previous_lookups, (w.lookups + 10) / (previous_lookups + 10) AS growth
    FROM weekly w LEFT JOIN weekly p ON p.tag = w.tag AND p.week_start = w.week_start - 7
    WHERE w.week_start > (SELECT min(log_date) FROM enriched_lookups)
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, tag)::INT AS position,
       tag, lookups, previous_lookups, growth
FROM compared
WHERE lookups > previous_lookups
QUALIFY position <= 20
