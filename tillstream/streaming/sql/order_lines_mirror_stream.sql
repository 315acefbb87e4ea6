SELECT
    sub_order_id, order_id, data ->> 'item_id' AS item_id, data ->> 'sub_order_status' AS sub_order_status,
    buy_count, total_price, modified_at, record_id
FROM last_line_changes
WHERE tp != 'DELETE'
