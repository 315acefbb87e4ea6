SELECT * FROM changes
WHERE topic = 'order_line_feed'
QUALIFY row_number() OVER (PARTITION BY sub_order_id ORDER BY modified_at DESC, arrived_at DESC, record_id DESC) = 1
