SELECT s.name_term, p.id, p.name, p.price::DOUBLE AS price
FROM (SELECT DISTINCT lower(coalesce(name_term, '')) AS name_term FROM access_log WHERE route = '/search') s
JOIN products p ON lower(p.name) LIKE '%' || s.name_term || '%' ESCAPE '\'
