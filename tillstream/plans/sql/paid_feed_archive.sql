SELECT
    record_id, order_id, sub_order_id, paid_at, pay_date, pay_hour, total_price, deal_price, buy_count, dept_id,
    dept_name, buyer_group_name, in_scope
FROM sales
