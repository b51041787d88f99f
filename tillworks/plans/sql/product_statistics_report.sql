WITH units AS (
    SELECT p.name,
        sum(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END)::BIGINT AS sold,
        sum(CASE WHEN o.status IN ('CREATED', 'PENDING') THEN l.quantity ELSE 0 END)::BIGINT AS waiting
    FROM order_lines l
    JOIN shop_orders o ON o.id = l.order_id
    JOIN products p ON p.id = l.product_id
    GROUP BY p.id, p.name
)
SELECT * FROM units WHERE sold + waiting > 0
