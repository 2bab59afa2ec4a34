-- uses: parsed_events
WITH paused AS (
    SELECT *, epoch_us(record_ts) - epoch_us(lag(record_ts) OVER (PARTITION BY customer_id ORDER BY record_ts)) AS pause
    FROM (SELECT DISTINCT * FROM parsed_events WHERE customer_id <> '')
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY customer_id ORDER BY record_ts) AS visit
    FROM paused
)
SELECT customer_id, min(record_ts) AS visit_start, max(record_ts) AS visit_end, count(*) AS event_count,
       count(*) FILTER (kind = 'lookup_product') AS lookups, count(*) FILTER (kind = 'purchase') AS purchases
FROM numbered
GROUP BY customer_id, visit
