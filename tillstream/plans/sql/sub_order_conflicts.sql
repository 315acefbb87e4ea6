SELECT
    sub_order_id,
    count(*) AS copies,
    count(DISTINCT (order_id, paid_at, total_price, buy_count)) AS variants,
    first(record_id ORDER BY arrived_at, record_id) AS first_record_id,
    first(total_price ORDER BY arrived_at, record_id) AS first_price,
    last(total_price ORDER BY arrived_at, record_id) AS last_price,
    min(arrived_at) AS first_arrived_at,
    max(arrived_at) AS last_arrived_at,
    last_arrived_at >= first_arrived_at + INTERVAL 72 HOUR AS outlived_memory
FROM sales
WHERE sub_order_id != ''
GROUP BY sub_order_id
HAVING copies > 1
