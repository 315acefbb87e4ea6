SELECT
    order_id,
    data ->> 'consumer_id' AS consumer_id,
    data ->> 'shop_id' AS shop_id,
    data ->> 'order_type' AS order_type,
    data ->> 'channel_id' AS channel_id,
    data ->> 'buyer_province' AS buyer_province,
    data ->> 'buyer_city' AS buyer_city,
    if(regexp_full_match(pay_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND pay_text >= '0001',
        try_cast(pay_text AS TIMESTAMP), NULL) AS paid_at,
    modified_at,
    record_id
FROM (SELECT *, left(data ->> 'pay_time', 19) AS pay_text FROM changes WHERE topic = 'order_header_feed')
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC, arrived_at DESC, record_id DESC) = 1
    AND tp != 'DELETE'
