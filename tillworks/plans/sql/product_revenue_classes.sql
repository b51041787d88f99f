WITH earning AS (
    SELECT p.id AS product_id, sum(p.price * l.quantity) AS revenue
    FROM order_lines l
    JOIN shop_orders o ON o.id = l.order_id
    JOIN products p ON p.id = l.product_id
    WHERE o.status = 'COMPLETE'
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best AS place, sum(revenue) OVER best AS so_far, sum(revenue) OVER () AS total
    FROM earning
    WHERE revenue > 0
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue::DOUBLE AS revenue, place, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE
        WHEN (so_far - ranked.revenue) * 100 < total * 80 THEN 'A'
        WHEN (so_far - ranked.revenue) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS revenue_class
FROM ranked
