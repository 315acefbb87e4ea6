WITH RECURSIVE passed AS (
    SELECT record_id, sub_order_id, arrived_at, total_price, 1 AS pass_no FROM first_sales
    UNION ALL
    SELECT s.record_id, s.sub_order_id, s.arrived_at, s.total_price, p.pass_no + 1
    FROM passed p
    JOIN sales s ON s.sub_order_id = p.sub_order_id AND s.arrived_at >= p.arrived_at + INTERVAL 72 HOUR
    QUALIFY row_number() OVER (PARTITION BY s.sub_order_id ORDER BY s.arrived_at, s.record_id) = 1
)
SELECT * FROM passed
