SELECT event_id, master_customer_id, session_key, event_ts, ingested_at,
       lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS event_type,
       sku, page_url, device, context.utm_source AS utm_source, context.utm_campaign AS utm_campaign
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM web_event)
WHERE rn = 1 AND NOT (event_ts > ingested_at OR event_ts < ingested_at - INTERVAL 30 DAY)
