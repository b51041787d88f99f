SELECT lower(o.email) AS email, count(*) AS order_count,
    count(*) FILTER (o.status IN ('CREATED', 'PENDING')) AS open_orders,
    coalesce(sum(e.amount) FILTER (e.paid AND NOT e.ended), 0)::BIGINT AS held_amount,
    max(o.created_at) AS last_order_at
FROM shop_orders o LEFT JOIN escrows e USING (contract)
WHERE lower(o.email) NOT IN (SELECT lower(email) FROM accounts)
GROUP BY 1
