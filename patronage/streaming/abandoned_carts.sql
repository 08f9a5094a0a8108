-- uses: clean_web_events
WITH known AS (SELECT * FROM clean_web_events WHERE master_customer_id IS NOT NULL),
items AS (
    SELECT master_customer_id, session_key, sku,
        max(event_ts) FILTER (event_type = 'add_to_cart') AS added,
        max(event_ts) FILTER (event_type = 'remove_from_cart') AS removed
    FROM known GROUP BY ALL
),
carts AS (
    SELECT master_customer_id, session_key, max(added) AS last_add_ts,
        list_sort(list(sku) FILTER (sku IS NOT NULL AND added IS NOT NULL AND (removed IS NULL OR removed < added))) AS skus
    FROM items GROUP BY ALL
)
SELECT master_customer_id, session_key, last_add_ts, skus
FROM carts c
WHERE len(skus) > 0 AND NOT EXISTS (
    SELECT 1 FROM known p
    WHERE p.event_type = 'purchase' AND p.master_customer_id = c.master_customer_id
        AND p.event_ts BETWEEN c.last_add_ts AND c.last_add_ts + INTERVAL 24 HOUR
)
