SELECT DISTINCT o.order_id, o.master_customer_id, o.order_ts,
       upper(regexp_replace(o.order_status, '^\s+|\s+$', '', 'g')) AS order_status,
       o.channel, o.order_total, o.loaded_at, CAST(v.versions AS INTEGER) AS versions
FROM order_header o
JOIN (SELECT order_id, max(loaded_at) AS last_load, count(DISTINCT loaded_at) AS versions
      FROM order_header GROUP BY order_id) v
  ON o.order_id = v.order_id AND o.loaded_at = v.last_load
