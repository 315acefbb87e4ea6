WITH grid AS (
    SELECT pay_date, unnest(range(24)) AS h FROM (SELECT DISTINCT pay_date FROM sales WHERE in_scope)
),
counted AS (
    SELECT g.pay_hour, h, coalesce(s.total_order_num, 0) AS orders
    FROM (SELECT h, strftime(pay_date + to_hours(h), '%Y%m%d%H') AS pay_hour FROM grid) g
    LEFT JOIN hourly_sales_stream s USING (pay_hour)
),
typical AS (
    SELECT *, median(orders::DOUBLE) OVER (PARTITION BY h) AS typical_orders FROM counted
)
SELECT
    pay_hour,
    orders AS total_order_num,
    typical_orders,
    median(abs(orders - typical_orders)) OVER (PARTITION BY h) AS typical_deviation,
    CASE
        WHEN orders > typical_orders + 6 * greatest(typical_deviation, 1) THEN 'spike'
        WHEN orders < typical_orders - 6 * greatest(typical_deviation, 1) THEN 'drop'
        ELSE 'normal'
    END AS verdict
FROM typical
