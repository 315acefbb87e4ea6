-- Every record of the paid-line feed, with the reason it is malformed, if it is.
WITH fields AS (
    SELECT
        *,
        body ->> 'order_id' AS order_id,
        body ->> 'sub_order_id' AS sub_order_id,
        body ->> 'consumer_id' AS consumer_id,
        body ->> 'item_id' AS item_id,
        body ->> 'barcode' AS barcode,
        coalesce(body ->> 'dept_id', body ->> 'deptId') AS dept_id,
        coalesce(body ->> 'dept_name', body ->> 'deptName') AS dept_name,
        coalesce(body ->> 'buyer_group_name', body ->> 'buyerGroupName') AS buyer_group_name,
        left(body ->> 'pay_time', 19) AS time_text,
        body ->> 'buy_count' AS count_text,
        body ->> 'total_price' AS price_text,
        body ->> 'deal_price' AS deal_text
    FROM feed_records
    WHERE topic = 'paid_line_feed'
),
typed AS (
    SELECT
        *,
        if(regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND time_text >= '0001',
            try_cast(time_text AS TIMESTAMP), NULL) AS paid_at,
        if(regexp_full_match(count_text, '-?\d{1,9}'), try_cast(count_text AS BIGINT), NULL) AS buy_count,
        if(regexp_full_match(price_text, '-?\d+(\.\d+)?([eE][+-]?\d+)?') AND abs(try_cast(price_text AS DOUBLE)) < 1e15,
            try_cast(price_text AS DECIMAL(18, 2)), NULL) AS total_price,
        if(regexp_full_match(deal_text, '-?\d+(\.\d+)?([eE][+-]?\d+)?') AND abs(try_cast(deal_text AS DOUBLE)) < 1e15,
            try_cast(deal_text AS DECIMAL(18, 2)), NULL) AS deal_price
    FROM fields
)
SELECT
    *,
    CASE
        WHEN coalesce(payload, '') = '' THEN 'empty_payload'
        WHEN body IS NULL THEN 'not_json_object'
        WHEN coalesce(order_id, '') = '' THEN 'no_order_id'
        WHEN paid_at IS NULL THEN 'bad_pay_time'
        WHEN total_price IS NULL THEN 'bad_total_price'
        WHEN buy_count IS NULL THEN 'bad_buy_count'
    END AS reason
FROM typed
