-- uses: current_orders, clean_email_events
WITH clicks AS (
    SELECT email_event_id, campaign_id, master_customer_id, event_ts
    FROM clean_email_events
    WHERE event_type = 'click' AND master_customer_id IS NOT NULL AND known_campaign
),
credited AS (
    SELECT c.campaign_id, o.order_total
    FROM current_orders o
    JOIN clicks c ON c.master_customer_id = o.master_customer_id
        AND c.event_ts BETWEEN o.order_ts - INTERVAL 720 HOUR AND o.order_ts
    WHERE o.order_status IN ('COMPLETE', 'SHIPPED')
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY c.event_ts DESC, c.email_event_id DESC) = 1
),
customers AS (SELECT campaign_id, count(DISTINCT master_customer_id) AS n FROM clicks GROUP BY ALL),
earned AS (SELECT campaign_id, count(*) AS n, sum(order_total) AS revenue FROM credited GROUP BY ALL)
SELECT e.campaign_id, e.campaign_name, e.campaign_type, coalesce(customers.n, 0) AS clicking_customers,
    coalesce(earned.n, 0) AS orders, coalesce(earned.revenue, 0)::DECIMAL(28,2) AS revenue
FROM email_campaign e
LEFT JOIN customers USING (campaign_id)
LEFT JOIN earned USING (campaign_id)
