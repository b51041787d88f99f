WITH items AS (
    SELECT DISTINCT l.order_id, l.product_id
    FROM order_lines l
    JOIN shop_orders o ON o.id = l.order_id
    JOIN products p ON p.id = l.product_id
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM items
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together,
    count(*) / a.baskets AS confidence_ab,
    count(*) / b.baskets AS confidence_ba,
    count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
