-- Every record of the change feeds, with the reason it is malformed, if it is.
WITH fields AS (
    SELECT
        *,
        body ->> 'tp' AS tp,
        body ->> 'es' AS es,
        if(json_type(body, '$.data') = 'OBJECT', body -> 'data', NULL) AS data,
        if(json_type(body, '$.updata') = 'OBJECT', body -> 'updata', NULL) AS updata,
        body ->> '$.data.order_id' AS order_id,
        if(topic = 'order_line_feed', body ->> '$.data.sub_order_id', NULL) AS sub_order_id,
        left(body ->> '$.data.modify_time', 19) AS time_text,
        body ->> '$.data.buy_count' AS count_text,
        body ->> '$.data.total_price' AS price_text,
        body ->> '$.data.minus_value' AS minus_text
    FROM feed_records
    WHERE topic != 'paid_line_feed'
),
typed AS (
    SELECT
        *,
        if(regexp_full_match(time_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND time_text >= '0001',
            try_cast(time_text AS TIMESTAMP), NULL) AS modified_at,
        if(regexp_full_match(count_text, '-?\d{1,9}'), try_cast(count_text AS BIGINT), NULL) AS buy_count,
        if(regexp_full_match(price_text, '-?\d+(\.\d+)?([eE][+-]?\d+)?') AND abs(try_cast(price_text AS DOUBLE)) < 1e15,
            try_cast(price_text AS DECIMAL(18, 2)), NULL) AS total_price,
        if(regexp_full_match(minus_text, '-?\d+(\.\d+)?([eE][+-]?\d+)?') AND abs(try_cast(minus_text AS DOUBLE)) < 1e15,
            try_cast(minus_text AS DECIMAL(18, 2)), NULL) AS minus_value
    FROM fields
)
SELECT
    *,
    CASE
        WHEN coalesce(payload, '') = '' THEN 'empty_payload'
        WHEN body IS NULL THEN 'not_json_object'
        WHEN coalesce(tp, '') NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'bad_tp'
        WHEN data IS NULL THEN 'no_data'
        WHEN coalesce(order_id, '') = '' THEN 'no_order_id'
        WHEN topic = 'order_line_feed' AND coalesce(sub_order_id, '') = '' THEN 'no_sub_order_id'
        WHEN modified_at IS NULL THEN 'bad_modify_time'
    END AS reason
FROM typed
