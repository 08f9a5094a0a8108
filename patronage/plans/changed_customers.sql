-- uses: rfm_features, return_cancel_flags, browse_signals, cart_signals, email_engagement
WITH changed AS (
    SELECT master_customer_id FROM order_header
    WHERE order_id IN (SELECT order_id FROM order_header WHERE loaded_at >= TIMESTAMP '2026-12-30')
    UNION
    SELECT master_customer_id FROM web_event WHERE ingested_at >= TIMESTAMP '2026-12-30'
    UNION
    SELECT master_customer_id FROM email_event WHERE event_ts >= TIMESTAMP '2026-12-30'
)
SELECT c.master_customer_id, r.frequency, r.monetary, r.first_order_date, r.last_order_date, f.orders,
    f.cancelled_orders, f.high_cancel_rate, f.is_net_returner, b.events, b.sessions, b.browse_conversion_score,
    b.last_event_ts, k.cart_conversion_flag, e.campaigns_delivered, e.campaigns_opened, e.email_engagement_rate
FROM changed c
LEFT JOIN rfm_features r USING (master_customer_id)
LEFT JOIN return_cancel_flags f USING (master_customer_id)
LEFT JOIN browse_signals b USING (master_customer_id)
LEFT JOIN cart_signals k USING (master_customer_id)
LEFT JOIN email_engagement e USING (master_customer_id)
WHERE c.master_customer_id IS NOT NULL
