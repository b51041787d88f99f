SELECT CASE WHEN o.status = 'PENDING' THEN 'in_transit' WHEN e.paid THEN 'awaiting_courier' ELSE 'unpaid' END AS stage,
    (((SELECT max(created_at)::DATE FROM shop_orders) - o.created_at::DATE) // 7)::INTEGER AS age_weeks,
    count(*) AS order_count,
    count(DISTINCT lower(o.email)) AS customer_count,
    sum(o.price)::DOUBLE AS price_sum,
    first(o.id ORDER BY o.created_at, o.id) AS oldest_order_id
FROM shop_orders o LEFT JOIN escrows e USING (contract)
WHERE o.status IN ('CREATED', 'PENDING')
GROUP BY 1, 2
