-- uses: parsed_events
WITH split AS (
    SELECT DISTINCT *,
           regexp_extract(event_time,
                          '^((?:19|2\d)\d\d-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)'
                          || '(?:Z|([+-])(\d\d):([0-5]\d))$', ['clock', 'sign', 'hours', 'minutes']) AS part
    FROM parsed_events
), zoned AS (
    SELECT *, coalesce(try_cast(part.hours AS INT) * 60 + try_cast(part.minutes AS INT), 0) AS zone_minutes
    FROM split
), timed AS (
    SELECT *, CASE WHEN zone_minutes <= 18 * 60 THEN
                  try_cast(part.clock AS TIMESTAMP) - to_minutes(if(part.sign = '-', -zone_minutes, zone_minutes))
              END AS client_ts
    FROM zoned
)
SELECT log_partition, log_offset, timezone('UTC', client_ts) AS client_ts,
       CASE WHEN customer_id IS NULL OR event_type IS NULL OR event_time IS NULL OR metadata IS NULL
                THEN 'null_field'
            WHEN kind = '' THEN 'blank_type'
            WHEN client_ts IS NULL THEN 'bad_time'
            WHEN kind = 'lookup_product' AND product_id IS NULL THEN 'no_product_id'
            ELSE 'valid' END AS verdict
FROM timed
