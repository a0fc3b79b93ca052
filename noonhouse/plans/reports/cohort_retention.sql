-- Active clients per cohort and month.
WITH orders AS (
    SELECT client_id, ordered_at,
        date_trunc('month', min(ordered_at) OVER (PARTITION BY client_id))::DATE AS cohort_month
    FROM order_headers WHERE client_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT client_id) AS cohort_size FROM orders GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, ordered_at)::INT AS month_offset,
    count(DISTINCT client_id) AS active_clients, cohort_size,
    active_clients / cohort_size AS retention
FROM orders JOIN cohorts USING (cohort_month) GROUP BY cohort_month, month_offset, cohort_size
