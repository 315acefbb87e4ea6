WITH marked AS (
    SELECT
        *,
        coalesce(sub_order_id, '') != ''
            AND row_number() OVER (PARTITION BY sub_order_id ORDER BY arrived_at, record_id) > 1 AS repeated
    FROM sales
    WHERE in_scope
)
SELECT
    pay_hour,
    count(DISTINCT order_id) FILTER (NOT repeated) AS total_order_num,
    sum(if(repeated, 0, total_price))::DECIMAL(28, 2) AS total_sale,
    sum(if(repeated, 0, buy_count))::BIGINT AS item_buy_num,
    count(*) FILTER (repeated) AS repeated_lines,
    sum(if(repeated, total_price, 0))::DECIMAL(28, 2) AS repeated_sale
FROM marked
GROUP BY pay_hour
