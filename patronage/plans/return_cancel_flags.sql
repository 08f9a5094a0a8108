-- uses: current_orders, current_lines
SELECT master_customer_id, orders, cancelled_orders, purchased_quantity, returned_quantity,
       CASE WHEN CAST(cancelled_orders AS DOUBLE) / orders > 0.5 THEN 1 ELSE 0 END AS high_cancel_rate,
       CASE WHEN purchased_quantity > 0 AND returned_quantity > 0.5 * purchased_quantity THEN 1 ELSE 0 END
         AS is_net_returner
FROM (
  SELECT o.master_customer_id,
         count(DISTINCT o.order_id) AS orders,
         count(DISTINCT o.order_id) FILTER (WHERE o.order_status = 'CANCELLED') AS cancelled_orders,
         CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS purchased_quantity,
         CAST(coalesce(sum(coalesce(l.returned_quantity, 0)), 0) AS BIGINT) AS returned_quantity
  FROM current_orders o
  LEFT JOIN current_lines l ON l.order_id = o.order_id AND l.line_status IN ('SHIPPED', 'RETURNED')
  WHERE o.master_customer_id IS NOT NULL
  GROUP BY o.master_customer_id
)
