-- uses: current_orders
WITH bought AS (
    SELECT master_customer_id AS customer, date_trunc('month', order_ts)::DATE AS month, order_total
    FROM current_orders
    WHERE order_status IN ('COMPLETE', 'SHIPPED') AND master_customer_id IS NOT NULL AND order_ts < DATE '2027-01-01'
), starts AS (
    SELECT customer, min(month) AS cohort_month FROM bought GROUP BY customer
), cohorts AS (
    SELECT cohort_month, count(*) AS customers FROM starts GROUP BY cohort_month
), months AS (
    SELECT cohort_month, customers, unnest(range(datediff('month', cohort_month, DATE '2027-01-01')))::INT AS month_number FROM cohorts
), spent AS (
    SELECT m.cohort_month, m.month_number, any_value(m.customers) AS customers, count(DISTINCT b.customer) AS active_customers,
           coalesce(sum(b.order_total), 0) AS revenue
    FROM months m LEFT JOIN (SELECT * FROM bought JOIN starts USING (customer)) b
      ON b.cohort_month = m.cohort_month AND datediff('month', m.cohort_month, b.month) = m.month_number
    GROUP BY ALL
)
SELECT cohort_month, month_number, customers, active_customers, revenue,
       (SELECT sum(e.revenue) FROM spent e WHERE e.cohort_month = s.cohort_month AND e.month_number <= s.month_number) AS cumulative_revenue
FROM spent s
