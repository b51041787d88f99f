WITH orders AS (
    SELECT lower(email) AS customer, price, date_trunc('month', created_at) AS month,
        date_trunc('month', min(created_at) OVER (PARTITION BY lower(email))) AS cohort
    FROM shop_orders
), sizes AS (
    SELECT cohort, count(DISTINCT customer) AS cohort_size FROM orders GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, datediff('month', cohort, month)::INTEGER AS months_later,
    count(DISTINCT customer) AS active_customers, sum(price)::DOUBLE AS order_value, cohort_size,
    count(DISTINCT customer) / cohort_size AS retention
FROM orders JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size
