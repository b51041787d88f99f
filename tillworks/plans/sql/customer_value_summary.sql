WITH memberships AS (
    SELECT DISTINCT product_id, category_id FROM product_categories WHERE category_id IN (SELECT id FROM categories)
), favourites AS (
    SELECT lower(o.email) AS email, m.category_id AS favourite_category_id
    FROM order_lines l
    JOIN shop_orders o ON o.id = l.order_id
    JOIN products p ON p.id = l.product_id
    JOIN memberships m ON m.product_id = p.id
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY lower(o.email) ORDER BY sum(l.quantity) DESC, m.category_id) = 1
), money AS (
    SELECT lower(email) AS email, count(*) AS order_count,
        coalesce(sum(price) FILTER (status = 'COMPLETE'), 0)::DOUBLE AS spent,
        coalesce(sum(price) FILTER (status IN ('CREATED', 'PENDING')), 0)::DOUBLE AS open_value,
        min(created_at) AS first_order_at, max(created_at) AS last_order_at
    FROM shop_orders
    GROUP BY 1
)
SELECT * FROM money LEFT JOIN favourites USING (email)
