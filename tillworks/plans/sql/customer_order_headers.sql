SELECT id, email, price::DOUBLE AS price, status, strftime(created_at, '%Y-%m-%dT%H:%M:%S') AS created
FROM shop_orders
WHERE lower(email) IN (SELECT lower(email) FROM access_log WHERE route = '/status')
