SELECT c.name AS category_name, k.id AS link_id, p.id AS product_id, l.id AS line_id, l.quantity,
    o.id AS order_id, o.status
FROM categories c
LEFT JOIN product_categories k ON k.category_id = c.id
LEFT JOIN products p ON p.id = k.product_id
LEFT JOIN order_lines l ON l.product_id = p.id
LEFT JOIN shop_orders o ON o.id = l.order_id
