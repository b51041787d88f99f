WITH lists AS (
    SELECT product_id, string_agg(name, '|' ORDER BY name) AS categories, count(*) AS category_count
    FROM (SELECT DISTINCT k.product_id, c.name FROM product_categories k JOIN categories c ON c.id = k.category_id)
    GROUP BY product_id
)
SELECT o.id AS order_id, p.id AS product_id, p.name, p.price::DOUBLE AS price, sum(l.quantity)::BIGINT AS quantity,
    count(*) AS line_count, sum(p.price * l.quantity)::DOUBLE AS line_value, lists.categories
FROM order_lines l
JOIN shop_orders o ON o.id = l.order_id
JOIN products p ON p.id = l.product_id
LEFT JOIN lists ON lists.product_id = p.id
GROUP BY ALL
