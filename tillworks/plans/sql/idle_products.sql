WITH demand AS (
    SELECT l.product_id, max(o.created_at) AS last_ordered_at, count(DISTINCT o.id) AS order_count
    FROM order_lines l JOIN shop_orders o ON o.id = l.order_id
    GROUP BY ALL
)
SELECT p.id AS product_id, p.name, p.price::DOUBLE AS price, d.last_ordered_at,
    ((SELECT max(created_at)::DATE FROM shop_orders) - d.last_ordered_at::DATE)::INTEGER AS idle_days,
    coalesce(d.order_count, 0) AS order_count
FROM products p LEFT JOIN demand d ON d.product_id = p.id
WHERE d.last_ordered_at IS NULL OR d.last_ordered_at::DATE <= (SELECT max(created_at)::DATE - 90 FROM shop_orders)
