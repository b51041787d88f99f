SELECT s.category_term, c.id, c.name
FROM (SELECT DISTINCT lower(coalesce(category_term, '')) AS category_term FROM access_log WHERE route = '/search') s
JOIN categories c ON lower(c.name) LIKE '%' || s.category_term || '%' ESCAPE '\'
