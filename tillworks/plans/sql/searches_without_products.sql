WITH searches AS (
    SELECT lower(coalesce(name_term, '')) AS name_term, lower(coalesce(category_term, '')) AS category_term,
        count(DISTINCT access_id) AS searches, count(DISTINCT lower(email)) AS searchers, max(ts) AS last_at
    FROM access_log
    WHERE route = '/search'
    GROUP BY 1, 2
), named AS (
    SELECT s.name_term, s.category_term, p.id
    FROM searches s JOIN products p ON lower(p.name) LIKE '%' || s.name_term || '%' ESCAPE '\'
), found AS (
    SELECT s.name_term, s.category_term
    FROM named s
    LEFT JOIN product_categories k ON k.product_id = s.id
    LEFT JOIN categories c ON c.id = k.category_id
    WHERE s.category_term = '' OR lower(c.name) LIKE '%' || s.category_term || '%' ESCAPE '\'
)
SELECT *, CASE WHEN name_term IN (SELECT name_term FROM named) THEN 'category' ELSE 'name' END AS cause
FROM searches ANTI JOIN found USING (name_term, category_term)
