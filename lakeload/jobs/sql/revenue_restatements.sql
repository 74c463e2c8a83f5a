WITH days AS (
    SELECT run_day, 1 + row_number() OVER (ORDER BY run_day) AS run
    FROM (SELECT DISTINCT CAST(captured_at AS DATE) AS run_day FROM order_changes)
    UNION ALL SELECT DATE '2026-03-27', 1
),
images AS (
    SELECT *, CAST(captured_at AS DATE) AS run_day,
           row_number() OVER (PARTITION BY CAST(captured_at AS DATE), order_id ORDER BY captured_at DESC) AS rn
    FROM order_changes
),
writes AS (
    SELECT 1 AS run, order_id, order_date, order_status, total_amount FROM shop_orders
    UNION ALL
    SELECT run, order_id, order_date, order_status, total_amount FROM images JOIN days USING (run_day)
    WHERE rn = 1 AND updated_at >= CAST(run_day AS TIMESTAMP) - INTERVAL 1 DAY
),
-- The whole orders table after every run.
states AS (
    SELECT d.run AS after_run, w.*, row_number() OVER (PARTITION BY d.run, w.order_id ORDER BY w.run DESC) AS age
    FROM days d JOIN writes w ON w.run <= d.run
),
report AS (
    SELECT after_run AS run, CAST(order_date AS DATE) AS order_day, count(*) AS orders, sum(coalesce(total_amount, 0)) AS revenue
    FROM states
    WHERE age = 1 AND order_date IS NOT NULL AND lower(trim(order_status, E' \t\r\n')) = 'completed'
    GROUP BY 1, 2
),
compared AS (
    SELECT coalesce(b.run, a.run + 1) AS run, coalesce(b.order_day, a.order_day) AS order_day,
           coalesce(a.orders, 0) AS orders_before, coalesce(b.orders, 0) AS orders_after,
           coalesce(a.revenue, 0) AS revenue_before, coalesce(b.revenue, 0) AS revenue_after
    FROM report a FULL JOIN report b ON b.run = a.run + 1 AND b.order_day = a.order_day
)
SELECT run, run_day, order_day, orders_before, orders_after, revenue_before, revenue_after
FROM compared JOIN days USING (run)
WHERE orders_before <> orders_after OR revenue_before <> revenue_after
