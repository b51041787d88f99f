WITH searches AS (
    SELECT DISTINCT lower(coalesce(name_term, '')) AS name_term, lower(coalesce(category_term, '')) AS category_term
    FROM access_log
    WHERE route = '/search'
), stock AS (
    SELECT s.name_term, k.category_id, count(DISTINCT p.id) AS product_count
    FROM (SELECT DISTINCT name_term FROM searches) s
    JOIN products p ON lower(p.name) LIKE '%' || s.name_term || '%' ESCAPE '\'
    JOIN product_categories k ON k.product_id = p.id
    GROUP BY ALL
)
SELECT s.name_term, s.category_term, c.name, coalesce(stock.product_count, 0) AS product_count
FROM searches s
JOIN categories c ON lower(c.name) LIKE '%' || s.category_term || '%' ESCAPE '\'
LEFT JOIN stock ON stock.name_term = s.name_term AND stock.category_id = c.id
WHERE s.name_term = '' OR stock.product_count > 0
