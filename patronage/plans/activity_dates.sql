-- uses: current_orders, clean_web_events
SELECT master_customer_id,
       min(order_date) AS first_order_date,
       greatest(max(order_date), max(event_date)) AS latest_active_date,
       CAST(date_diff('day', max(event_date), DATE '2027-01-01') AS INTEGER) AS effective_recency
FROM (
  SELECT master_customer_id, CAST(order_ts AS DATE) AS order_date, CAST(NULL AS DATE) AS event_date
  FROM current_orders WHERE master_customer_id IS NOT NULL
  UNION ALL
  SELECT master_customer_id, NULL, CAST(event_ts AS DATE) FROM clean_web_events WHERE master_customer_id IS NOT NULL
)
GROUP BY master_customer_id
