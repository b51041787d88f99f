WITH delivered AS (
    SELECT k.category_id, strftime(o.created_at, '%Y-%m') AS order_month, sum(l.quantity) AS quantity
    FROM order_lines l
    JOIN shop_orders o ON o.id = l.order_id
    JOIN products p ON p.id = l.product_id
    JOIN product_categories k ON k.product_id = p.id
    WHERE o.status = 'COMPLETE'
    GROUP BY ALL
), calendar AS (
    SELECT id AS category_id, name,
        unnest((SELECT list(DISTINCT strftime(created_at, '%Y-%m')) FROM shop_orders)) AS order_month
    FROM categories
), ranked AS (
    SELECT category_id, order_month, name, coalesce(quantity, 0)::BIGINT AS total_quantity,
        row_number() OVER (PARTITION BY order_month ORDER BY coalesce(quantity, 0) DESC, name) AS place
    FROM calendar LEFT JOIN delivered USING (category_id, order_month)
)
SELECT order_month, name, total_quantity, place,
    lag(place) OVER (PARTITION BY category_id ORDER BY order_month) - place AS places_gained
FROM ranked
