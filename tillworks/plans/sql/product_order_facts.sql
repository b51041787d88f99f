SELECT p.id AS product_id, p.name, l.id AS line_id, l.quantity, o.id AS order_id, o.status
FROM products p
FULL JOIN order_lines l ON l.product_id = p.id
FULL JOIN shop_orders o ON o.id = l.order_id
