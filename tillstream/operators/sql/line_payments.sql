SELECT
    * REPLACE (coalesce(total_price, 0) AS total_price, coalesce(minus_value, 0) AS minus_value),
    data ->> 'item_id' AS item_id,
    data ->> 'barcode' AS barcode
FROM changes
WHERE topic = 'order_line_feed'
    AND tp = 'UPDATE'
    AND list_contains(json_keys(updata), 'sub_order_status')
    AND (data ->> 'sub_order_status') = '4'
    AND coalesce(data ->> 'original_sub_order_id', '') = ''
