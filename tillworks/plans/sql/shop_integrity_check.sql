SELECT 'line_order' AS rule_name, count(*) AS checked, count(*) FILTER (broken) AS violations
FROM (SELECT order_id NOT IN (SELECT id FROM shop_orders) AS broken FROM order_lines)
UNION ALL
SELECT 'line_product' AS rule_name, count(*) AS checked, count(*) FILTER (broken) AS violations
FROM (SELECT product_id NOT IN (SELECT id FROM products) AS broken FROM order_lines)
UNION ALL
SELECT 'line_quantity' AS rule_name, count(*) AS checked, count(*) FILTER (broken) AS violations
FROM (SELECT quantity <= 0 AS broken FROM order_lines)
UNION ALL
SELECT 'link_product' AS rule_name, count(*) AS checked, count(*) FILTER (broken) AS violations
FROM (SELECT product_id NOT IN (SELECT id FROM products) AS broken FROM product_categories)
UNION ALL
SELECT 'link_category' AS rule_name, count(*) AS checked, count(*) FILTER (broken) AS violations
FROM (SELECT category_id NOT IN (SELECT id FROM categories) AS broken FROM product_categories)
UNION ALL
SELECT 'link_repeated' AS rule_name, count(*) AS checked, count(*) FILTER (broken) AS violations
FROM (SELECT id > min(id) OVER (PARTITION BY product_id, category_id) AS broken FROM product_categories)
UNION ALL
SELECT 'product_price' AS rule_name, count(*) AS checked, count(*) FILTER (broken) AS violations
FROM (SELECT price <= 0 AS broken FROM products)
UNION ALL
SELECT 'product_name' AS rule_name, count(*) AS checked, count(*) FILTER (broken) AS violations
FROM (SELECT id > min(id) OVER (PARTITION BY lower(name)) AS broken FROM products)
UNION ALL
SELECT 'product_unlinked' AS rule_name, count(*) AS checked, count(*) FILTER (broken) AS violations
FROM (SELECT id NOT IN (SELECT product_id FROM product_categories) AS broken FROM products)
UNION ALL
SELECT 'order_status' AS rule_name, count(*) AS checked, count(*) FILTER (broken) AS violations
FROM (SELECT status NOT IN ('CREATED', 'PENDING', 'COMPLETE') AS broken FROM shop_orders)
UNION ALL
SELECT 'order_lines_lost' AS rule_name, count(*) AS checked, count(*) FILTER (broken) AS violations
FROM (SELECT price > 0 AND id NOT IN (SELECT order_id FROM order_lines) AS broken FROM shop_orders)
UNION ALL
SELECT 'account_role' AS rule_name, count(*) AS checked, count(*) FILTER (broken) AS violations
FROM (SELECT role_name NOT IN ('owner', 'customer', 'courier') AS broken FROM accounts)
