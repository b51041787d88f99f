WITH searches AS (
    SELECT DISTINCT lower(coalesce(name_term, '')) AS name_term, lower(coalesce(category_term, '')) AS category_term
    FROM access_log
    WHERE route = '/search'
), lists AS (
    SELECT product_id, string_agg(name, '|' ORDER BY name) AS categories, count(*) AS category_count
    FROM (SELECT DISTINCT k.product_id, c.name FROM product_categories k JOIN categories c ON c.id = k.category_id)
    GROUP BY product_id
)
SELECT s.name_term, s.category_term, p.id AS product_id, p.name, p.price::DOUBLE AS price, lists.categories
FROM searches s
JOIN products p ON lower(p.name) LIKE '%' || s.name_term || '%' ESCAPE '\'
LEFT JOIN lists ON lists.product_id = p.id
WHERE s.category_term = '' OR EXISTS (
    SELECT 1 FROM product_categories k JOIN categories c ON c.id = k.category_id
    WHERE k.product_id = p.id AND lower(c.name) LIKE '%' || s.category_term || '%' ESCAPE '\'
)
