WITH memberships AS (
    SELECT DISTINCT product_id, category_id FROM product_categories WHERE category_id IN (SELECT id FROM categories)
), sellers AS (
    SELECT p.id AS product_id, p.name, sum(l.quantity)::BIGINT AS sold
    FROM order_lines l
    JOIN shop_orders o ON o.id = l.order_id
    JOIN products p ON p.id = l.product_id
    WHERE o.status = 'COMPLETE'
    GROUP BY ALL
)
SELECT category_id, (row_number() OVER (PARTITION BY category_id ORDER BY sold DESC, product_id))::INTEGER AS place,
    product_id, name, sold, sold / sum(sold) OVER (PARTITION BY category_id) AS share
FROM sellers JOIN memberships USING (product_id)
WHERE sold > 0
QUALIFY place <= 10
