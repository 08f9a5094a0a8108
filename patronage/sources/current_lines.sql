SELECT DISTINCT l.order_id, l.line_number, l.sku, l.product_category, l.quantity, l.unit_price, l.discount_amount,
       upper(regexp_replace(l.line_status, '^\s+|\s+$', '', 'g')) AS line_status,
       l.returned_quantity, l.shipped_ts,
       l.order_id IN (SELECT order_id FROM order_header) AS has_order
FROM order_line l
