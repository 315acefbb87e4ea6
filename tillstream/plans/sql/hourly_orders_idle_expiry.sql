WITH numbered AS (
    SELECT
        pay_hour,
        order_id,
        row_number() OVER arrival AS n,
        n > 2 AND arrived_at > lag(arrived_at) OVER arrival + INTERVAL 60 SECOND AS empties
    FROM sales
    WHERE in_scope
    WINDOW arrival AS (PARTITION BY pay_hour ORDER BY arrived_at, record_id)
),
bounded AS (
    SELECT *, max(if(empties, n - 1, 1)) OVER (PARTITION BY pay_hour) AS first_kept FROM numbered
)
SELECT
    pay_hour,
    if(count(*) = 1, 0, count(DISTINCT order_id) FILTER (n >= first_kept)) AS reported_orders,
    count(*) FILTER (empties) AS resets,
    count(DISTINCT order_id) AS true_orders
FROM bounded
GROUP BY pay_hour
