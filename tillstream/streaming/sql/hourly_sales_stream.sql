SELECT
    pay_hour,
    count(DISTINCT order_id) AS total_order_num,
    sum(total_price)::DECIMAL(28, 2) AS total_sale,
    sum(buy_count)::BIGINT AS item_buy_num
FROM sales
WHERE in_scope
GROUP BY pay_hour
