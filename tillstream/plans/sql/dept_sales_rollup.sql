WITH labelled AS (
    SELECT
        pay_date, order_id, total_price, buy_count,
        coalesce(nullif(dept_id, ''), '-1') AS d,
        coalesce(nullif(buyer_group_name, ''), '-1') AS g,
        coalesce(nullif(body ->> 'buyer', ''), '-1') AS b,
        unnest(['buyer', 'group', 'dept', 'day']) AS rollup_level
    FROM first_sales
)
SELECT
    pay_date,
    rollup_level,
    if(rollup_level != 'day', d, '') AS dept_id,
    if(rollup_level IN ('buyer', 'group'), g, '') AS buyer_group_name,
    if(rollup_level = 'buyer', b, '') AS buyer,
    count(DISTINCT order_id) AS total_order_num,
    sum(total_price)::DECIMAL(28, 2) AS total_sale,
    sum(buy_count)::BIGINT AS item_buy_num
FROM labelled
GROUP BY ALL
