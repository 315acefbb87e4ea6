SELECT * FROM line_payments
QUALIFY row_number() OVER (PARTITION BY sub_order_id ORDER BY modified_at, arrived_at, record_id) = 1
