-- uses: clean_web_events
SELECT master_customer_id,
       count(*) AS events,
       count(DISTINCT session_key) AS sessions,
       count(DISTINCT session_key) FILTER (WHERE event_type = 'purchase') AS purchase_sessions,
       max(event_ts) AS last_event_ts
FROM clean_web_events
WHERE master_customer_id IS NOT NULL
GROUP BY master_customer_id
