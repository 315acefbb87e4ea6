SELECT
    record_id, order_id, sub_order_id, item_id, modified_at, buy_count, total_price,
    total_price - minus_value AS deal_price
FROM line_payments
