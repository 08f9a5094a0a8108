-- uses: current_orders
SELECT master_customer_id,
       CAST(count(*) FILTER (WHERE order_status IN ('COMPLETE', 'SHIPPED')) AS INTEGER) AS frequency,
       CASE WHEN count(*) FILTER (WHERE order_status IN ('COMPLETE', 'SHIPPED')) > 0
            THEN CAST(coalesce(sum(order_total) FILTER (WHERE order_status IN ('COMPLETE', 'SHIPPED')), 0)
                      AS DECIMAL(28, 2)) END AS monetary,
       CAST(date_diff('day', max(CAST(order_ts AS DATE)) FILTER (WHERE order_status IN ('COMPLETE', 'SHIPPED')),
                      DATE '2027-01-01') AS INTEGER) AS recency,
       min(CAST(order_ts AS DATE)) AS first_order_date,
       max(CAST(order_ts AS DATE)) AS last_order_date
FROM current_orders
WHERE master_customer_id IS NOT NULL
GROUP BY master_customer_id
