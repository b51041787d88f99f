SELECT e.contract, o.id AS order_id, regexp_replace(lower(e.courier_address), '^0x', '') AS courier_address, e.amount,
    e.amount * 20 // 100 AS courier_share,
    (e.amount - courier_share) * 80 // 100 AS owner_share,
    e.amount - courier_share - owner_share AS remainder
FROM escrows e LEFT JOIN shop_orders o USING (contract)
WHERE e.ended
