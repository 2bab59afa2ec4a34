-- uses: parsed_events
SELECT log_partition, log_offset,
       coalesce(product_json, product_pair, bare) AS product_id,
       CASE WHEN product_json IS NOT NULL THEN 'json' WHEN product_pair IS NOT NULL THEN 'pair'
            WHEN bare IS NOT NULL THEN 'bare' END AS product_id_form,
       coalesce(session_json, session_pair, bare) AS session_id,
       CASE WHEN session_json IS NOT NULL THEN 'json' WHEN session_pair IS NOT NULL THEN 'pair'
            WHEN bare IS NOT NULL THEN 'bare' END AS session_id_form,
       coalesce(channel_json, channel_pair, bare) AS channel,
       CASE WHEN channel_json IS NOT NULL THEN 'json' WHEN channel_pair IS NOT NULL THEN 'pair'
            WHEN bare IS NOT NULL THEN 'bare' END AS channel_form
FROM parsed_events
