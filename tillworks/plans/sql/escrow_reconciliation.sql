WITH pairs AS (
    SELECT *, status IN ('PENDING', 'COMPLETE') AS shipped FROM shop_orders FULL JOIN escrows USING (contract)
), findings AS (
    SELECT *, 'order_without_escrow' AS problem FROM pairs WHERE paid IS NULL
    UNION ALL SELECT *, 'escrow_without_order' FROM pairs WHERE id IS NULL
    UNION ALL SELECT *, 'shipped_unpaid' FROM pairs WHERE shipped AND NOT paid
    UNION ALL SELECT *, 'courier_mismatch' FROM pairs
        WHERE shipped = (regexp_replace(lower(courier_address), '^0x', '') = repeat('0', 40))
    UNION ALL SELECT *, 'ended_mismatch' FROM pairs WHERE ended <> (status = 'COMPLETE')
    UNION ALL SELECT *, 'wrong_amount' FROM pairs WHERE paid AND amount <> ceil(price)
)
SELECT contract, problem, id AS order_id, status, amount FROM findings
