WITH delivered AS (
    SELECT k.category_id, l.quantity
    FROM order_lines l
    JOIN shop_orders o ON o.id = l.order_id
    JOIN products p ON p.id = l.product_id
    JOIN product_categories k ON k.product_id = p.id
    WHERE o.status = 'COMPLETE'
), totals AS (
    SELECT c.name, coalesce(sum(d.quantity), 0)::BIGINT AS total_quantity
    FROM categories c LEFT JOIN delivered d ON d.category_id = c.id
    GROUP BY c.id, c.name
)
SELECT row_number() OVER (ORDER BY total_quantity DESC, name) AS place, name, total_quantity FROM totals
