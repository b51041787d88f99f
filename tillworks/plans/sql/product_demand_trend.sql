WITH daily AS (
    SELECT l.product_id, o.created_at::DATE AS order_date, sum(l.quantity)::BIGINT AS units
    FROM order_lines l
    JOIN shop_orders o ON o.id = l.order_id
    JOIN products p ON p.id = l.product_id
    GROUP BY ALL
)
SELECT d.product_id, d.order_date, d.units,
    (sum(e.units) FILTER (d.order_date - e.order_date < 7))::BIGINT AS units_7d,
    (sum(e.units) FILTER (d.order_date - e.order_date < 28))::BIGINT AS units_28d,
    sum(e.units)::BIGINT AS units_to_date
FROM daily d JOIN daily e ON e.product_id = d.product_id AND e.order_date <= d.order_date
GROUP BY ALL
