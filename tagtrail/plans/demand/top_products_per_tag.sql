-- uses: lookup_tags
WITH drawn AS (
    SELECT tag, product_id, count(DISTINCT session_id) AS sessions, count(*) AS lookups
    FROM lookup_tags
    WHERE session_id <> ''
    GROUP BY ALL
)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY sessions DESC, lookups DESC, product_id)::INT AS position,
       product_id, sessions, lookups
FROM drawn
QUALIFY position <= 5
