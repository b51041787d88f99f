WITH couriers AS (
    SELECT regexp_replace(lower(courier_address), '^0x', '') AS courier_address,
        count(*) FILTER (ended) AS delivered,
        coalesce(sum(amount * 20 // 100) FILTER (ended), 0)::BIGINT AS earned,
        count(*) FILTER (NOT ended) AS in_transit,
        coalesce(sum(amount * 20 // 100) FILTER (NOT ended), 0)::BIGINT AS expected
    FROM escrows
    GROUP BY 1
)
SELECT *, rank() OVER (ORDER BY earned DESC) AS place FROM couriers WHERE courier_address <> repeat('0', 40)
