WITH priced AS (
    SELECT o.id, o.price, coalesce(sum(p.price * l.quantity), 0) AS total,
        count(l.id) AS line_count, count(l.id) - count(p.id) AS unpriced_lines
    FROM shop_orders o
    LEFT JOIN order_lines l ON l.order_id = o.id
    LEFT JOIN products p ON p.id = l.product_id
    GROUP BY o.id, o.price
)
SELECT id AS order_id, price::DOUBLE AS stored_price, total::DOUBLE AS line_total,
    (price - total)::DOUBLE AS difference, line_count, unpriced_lines
FROM priced
WHERE abs(price - total) > 0.1 OR unpriced_lines > 0
