WITH latest AS (
    SELECT user_id, order_date FROM (
        SELECT order_id, user_id, order_date, captured_at FROM order_changes
        UNION ALL SELECT order_id, user_id, order_date, NULL FROM shop_orders
    ) QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY captured_at DESC NULLS LAST) = 1
),
orders AS (
    SELECT user_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
           CAST(date_trunc('month', min(order_date) OVER (PARTITION BY user_id)) AS DATE) AS cohort_month
    FROM latest WHERE user_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(DISTINCT user_id) AS customers, any_value(size) AS cohort_size, count(DISTINCT user_id) / any_value(size) AS retention
FROM orders JOIN (SELECT cohort_month, count(DISTINCT user_id) AS size FROM orders GROUP BY cohort_month) USING (cohort_month)
GROUP BY cohort_month, months_since
