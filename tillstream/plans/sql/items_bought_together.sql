WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS item_orders, count(DISTINCT order_id) OVER () AS all_orders
    FROM (SELECT DISTINCT order_id, item_id FROM sales WHERE item_id != '')
)
SELECT
    a.item_id AS item_a,
    b.item_id AS item_b,
    count(*) AS both_orders,
    a.item_orders AS orders_a,
    b.item_orders AS orders_b,
    both_orders * max(a.all_orders) / (orders_a * orders_b) AS lift
FROM baskets a
JOIN baskets b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY item_a, item_b, orders_a, orders_b
HAVING both_orders >= 3
