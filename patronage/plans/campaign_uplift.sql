-- uses: current_orders, clean_email_events
WITH customers AS (
    SELECT DISTINCT master_customer_id AS id FROM customer_contact
), orders AS (
    SELECT master_customer_id AS id, order_ts, order_total FROM current_orders WHERE order_status IN ('COMPLETE', 'SHIPPED')
), acts AS (
    SELECT campaign_id, id,
           count(*) FILTER (WHERE order_ts < send_ts) AS before,
           coalesce(sum(order_total) FILTER (WHERE order_ts >= send_ts), 0) AS spend
    FROM email_campaign JOIN orders
      ON order_ts >= send_ts - INTERVAL 365 DAYS AND order_ts < send_ts + INTERVAL 30 DAYS
    GROUP BY campaign_id, id
), received AS (
    SELECT DISTINCT campaign_id, master_customer_id AS id, true AS got FROM clean_email_events WHERE event_type = 'delivered'
), seen AS (
    SELECT c.campaign_id, least(coalesce(a.before, 0), 5) AS habit, coalesce(a.spend, 0) AS spend, coalesce(r.got, false) AS got
    FROM email_campaign c CROSS JOIN customers u
    LEFT JOIN acts a ON a.campaign_id = c.campaign_id AND a.id = u.id
    LEFT JOIN received r ON r.campaign_id = c.campaign_id AND r.id = u.id
), cells AS (
    SELECT campaign_id, habit, count(*) FILTER (WHERE got) AS recipients, sum(spend) FILTER (WHERE got) AS revenue,
           avg(spend) FILTER (WHERE NOT got) AS usual
    FROM seen GROUP BY campaign_id, habit
)
SELECT c.campaign_id, c.campaign_name, CAST(coalesce(sum(recipients), 0) AS BIGINT) AS recipients,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(28, 2)) AS revenue, coalesce(sum(recipients * usual), 0) AS expected_revenue
FROM email_campaign c LEFT JOIN cells k ON k.campaign_id = c.campaign_id AND k.recipients > 0 AND k.usual IS NOT NULL
GROUP BY c.campaign_id, c.campaign_name
