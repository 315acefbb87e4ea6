SELECT
    record_id, tp, order_id, data ->> 'consumer_id' AS consumer_id, data ->> 'shop_id' AS shop_id,
    data ->> 'pay_time' AS pay_time, modified_at
FROM header_payments
