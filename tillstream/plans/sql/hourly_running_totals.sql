SELECT
    record_id,
    pay_hour,
    count(DISTINCT order_id) OVER so_far AS total_order_num,
    (sum(total_price) OVER so_far)::DECIMAL(28, 2) AS total_sale,
    (sum(buy_count) OVER so_far)::BIGINT AS item_buy_num
FROM sales
WHERE in_scope
WINDOW so_far AS (PARTITION BY pay_hour ORDER BY arrived_at, record_id)
