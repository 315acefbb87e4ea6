SELECT
    pay_hour,
    coalesce(nullif(body ->> 'buyer', ''), '-1') AS buyer,
    count(*) AS sub_orders,
    count(DISTINCT order_id) AS total_order_num,
    sum(total_price)::DECIMAL(28, 2) AS total_sale,
    sum(buy_count)::BIGINT AS item_buy_num
FROM first_sales
GROUP BY ALL
