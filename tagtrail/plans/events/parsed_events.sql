-- Events that are no tombstones, with their folded type and three metadata fields in each of their forms.
WITH stripped AS (
    SELECT *,
           lower(translate(regexp_replace(event_type, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                           chr(383) || chr(8490) || chr(304) || chr(305), 'skii')) AS kind,
           regexp_replace(metadata, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
    FROM session_events
    WHERE NOT is_tombstone
), searched AS (
    -- Letter classes stand in for (?i), which here would fold more than ASCII.
    SELECT *, [
        regexp_extract(text, '"product_id"[\t-\r ]*:[\t-\r ]*"?([^",}]+)', 1),
        regexp_extract(text, '"session_id"[\t-\r ]*:[\t-\r ]*"?([^",}]+)', 1),
        regexp_extract(text, '"channel"[\t-\r ]*:[\t-\r ]*"?([^",}]+)', 1),
        regexp_extract(text, '(?:^|[&;,\t-\r ])[pP][rR][oO][dD][uU][cC][tT]_[iI][dD]'
                             || '[\t-\r ]*[:=][\t-\r ]*([^&;,\t-\r ]+)', 1),
        regexp_extract(text, '(?:^|[&;,\t-\r ])[sS][eE][sS][sS][iI][oO][nN]_[iI][dD]'
                             || '[\t-\r ]*[:=][\t-\r ]*([^&;,\t-\r ]+)', 1),
        regexp_extract(text, '(?:^|[&;,\t-\r ])[cC][hH][aA][nN][nN][eE][lL]'
                             || '[\t-\r ]*[:=][\t-\r ]*([^&;,\t-\r ]+)', 1)
    ] AS matches
    FROM stripped
), cleaned AS (
    SELECT *,
           list_transform(matches, lambda m: CASE
               WHEN regexp_matches(m, '[^\t-\r\x1c-\x1f\pZ]|[\x{a0}\x{2007}\x{202f}]')
               THEN regexp_replace(m, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END) AS found,
           CASE WHEN text <> '' AND NOT contains(text, '=') AND NOT contains(text, ':') THEN text END AS bare
    FROM searched
)
SELECT * EXCLUDE (matches, found),
       found[1] AS product_json, found[2] AS session_json, found[3] AS channel_json,
       found[4] AS product_pair, found[5] AS session_pair, found[6] AS channel_pair,
       coalesce(found[1], found[4], bare) AS product_id,
       coalesce(found[2], found[5], bare, customer_id, '') AS session_id,
       make_timestamp(epoch_us(record_ts))::DATE AS log_date
FROM cleaned
