-- Each keyed product record once, with its number and the interval in which it is its product's last change.
WITH numbered AS (
    SELECT *, row_number() OVER in_log AS number, max(record_ts) OVER in_log AS valid_from
    FROM (SELECT DISTINCT * FROM product_changes WHERE record_key IS NOT NULL)
    WINDOW in_log AS (PARTITION BY record_key ORDER BY log_offset, log_partition)
)
SELECT *, lead(valid_from) OVER (PARTITION BY record_key ORDER BY number) AS valid_to FROM numbered
