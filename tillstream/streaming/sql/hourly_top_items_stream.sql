WITH items AS (
    SELECT pay_hour, item_id, sum(total_price)::DECIMAL(28, 2) AS revenue, sum(buy_count)::BIGINT AS units
    FROM sales
    WHERE in_scope AND item_id != ''
    GROUP BY ALL
)
SELECT
    pay_hour,
    (row_number() OVER (PARTITION BY pay_hour ORDER BY revenue DESC, item_id))::INT AS place,
    item_id,
    nullif(lookup_value, '') AS item_name,
    revenue,
    units
FROM items
LEFT JOIN entries ON lookup_key = 'item_name_cache' || item_id
QUALIFY place <= 10
