-- uses: clean_web_events
SELECT master_customer_id,
       count(*) AS events,
       count(DISTINCT session_key) AS sessions,
       count(*) FILTER (WHERE event_type = 'product_view') AS product_views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_carts,
       count(DISTINCT session_key) FILTER (WHERE event_type = 'purchase') AS purchase_sessions,
       CAST(count(DISTINCT session_key) FILTER (WHERE event_type = 'purchase') AS DOUBLE)
         / count(DISTINCT session_key) AS browse_conversion_score,
       max(event_ts) AS last_event_ts
FROM clean_web_events
WHERE master_customer_id IS NOT NULL
GROUP BY master_customer_id
