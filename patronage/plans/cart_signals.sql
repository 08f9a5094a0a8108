-- uses: clean_web_events
SELECT master_customer_id, last_add_to_cart_ts, last_purchase_ts,
       CASE WHEN last_purchase_ts IS NOT NULL
                 AND (last_add_to_cart_ts IS NULL OR last_purchase_ts >= last_add_to_cart_ts) THEN 1 ELSE 0 END
         AS cart_conversion_flag
FROM (
  SELECT master_customer_id,
         max(event_ts) FILTER (WHERE event_type = 'add_to_cart') AS last_add_to_cart_ts,
         max(event_ts) FILTER (WHERE event_type = 'purchase') AS last_purchase_ts
  FROM clean_web_events
  WHERE master_customer_id IS NOT NULL AND event_type IN ('add_to_cart', 'purchase')
  GROUP BY master_customer_id
)
