SELECT string_agg(DISTINCT c.name, '|' ORDER BY c.name) AS categories, p.name, p.price::DOUBLE AS price,
    CASE
        WHEN count(c.name) = 0 THEN 'no category'
        WHEN bool_or(contains(c.name, '|')) THEN 'separator in a category'
        WHEN p.price <= 0 THEN 'price not above 0'
    END AS problem
FROM products p
LEFT JOIN product_categories k ON k.product_id = p.id
LEFT JOIN categories c ON c.id = k.category_id
GROUP BY p.id, p.name, p.price
