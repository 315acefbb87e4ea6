SELECT * FROM sales
WHERE sub_order_id != ''
QUALIFY row_number() OVER (PARTITION BY sub_order_id ORDER BY arrived_at, record_id) = 1
