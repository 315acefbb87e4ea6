SELECT 'header' AS side, topic, record_id, arrived_at, order_id, sub_order_id, modified_at, t FROM header_payments
UNION ALL
SELECT 'line', topic, record_id, arrived_at, order_id, sub_order_id, modified_at, t FROM line_payments
