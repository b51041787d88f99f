WITH lists AS (
    SELECT product_id, string_agg(name, '|' ORDER BY name) AS categories, count(*) AS category_count
    FROM (SELECT DISTINCT k.product_id, c.name FROM product_categories k JOIN categories c ON c.id = k.category_id)
    GROUP BY product_id
)
SELECT p.id AS product_id, p.name, p.price::DOUBLE AS price, lists.categories,
    coalesce(lists.category_count, 0) AS category_count
FROM products p LEFT JOIN lists ON lists.product_id = p.id
