WITH lists AS (
    SELECT product_id, string_agg(name, '|' ORDER BY name) AS categories, count(*) AS category_count
    FROM (SELECT DISTINCT k.product_id, c.name FROM product_categories k JOIN categories c ON c.id = k.category_id)
    GROUP BY product_id
), items AS (
    SELECT l.order_id, p.name, p.price, arg_min(l.quantity, l.id) AS quantity, lists.categories,
        row_number() OVER (PARTITION BY l.order_id ORDER BY min(l.id)) AS item_no
    FROM order_lines l
    JOIN products p ON p.id = l.product_id
    LEFT JOIN lists ON lists.product_id = p.id
    GROUP BY l.order_id, p.id, p.name, p.price, lists.categories
)
SELECT o.id AS order_id, coalesce(i.item_no, 0)::INTEGER AS item_no, o.email, o.status,
    o.price::DOUBLE AS order_price, strftime(o.created_at, '%Y-%m-%dT%H:%M:%S') AS created,
    i.name, i.price::DOUBLE AS price, i.quantity, i.categories
FROM shop_orders o LEFT JOIN items i ON i.order_id = o.id
