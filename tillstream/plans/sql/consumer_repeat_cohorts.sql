WITH dated AS (
    SELECT *, min(pay_date) OVER (PARTITION BY consumer_id) AS cohort_date FROM first_sales WHERE consumer_id != ''
),
sized AS (
    SELECT *, count(DISTINCT consumer_id) OVER (PARTITION BY cohort_date) AS cohort_size FROM dated
)
SELECT
    cohort_date,
    (pay_date - cohort_date)::INT AS days_since,
    cohort_size,
    count(DISTINCT consumer_id) AS active_consumers,
    sum(total_price)::DECIMAL(28, 2) AS total_sale,
    active_consumers / cohort_size AS retention
FROM sized
GROUP BY cohort_date, days_since, cohort_size
