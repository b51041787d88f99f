WITH memberships AS (
    SELECT DISTINCT product_id, category_id FROM product_categories WHERE category_id IN (SELECT id FROM categories)
), sales AS (
    SELECT l.order_id, l.product_id, strftime(o.created_at, '%Y-%m') AS month, l.quantity, p.price * l.quantity AS value
    FROM order_lines l
    JOIN shop_orders o ON o.id = l.order_id
    JOIN products p ON p.id = l.product_id
    WHERE o.status = 'COMPLETE'
), counted (grain, category_id, order_month, order_id, quantity, value) AS (
    SELECT 'category_month', category_id, month, order_id, quantity, value FROM sales NATURAL JOIN memberships
    UNION ALL SELECT 'category', category_id, 'all', order_id, quantity, value FROM sales NATURAL JOIN memberships
    UNION ALL SELECT 'month', 0, month, order_id, quantity, value FROM sales
    UNION ALL SELECT 'total', 0, 'all', order_id, quantity, value FROM sales
)
SELECT grain, category_id, order_month,
    sum(quantity)::BIGINT AS units, sum(value)::DOUBLE AS revenue, count(DISTINCT order_id) AS order_count
FROM counted
GROUP BY ALL
