WITH cities AS (
    SELECT
        pay_date,
        coalesce(nullif(body ->> 'buyer_province', ''), '-1') AS buyer_province,
        coalesce(nullif(body ->> 'buyer_city', ''), '-1') AS buyer_city,
        count(DISTINCT order_id) AS total_order_num,
        count(DISTINCT nullif(consumer_id, '')) AS consumers,
        sum(total_price)::DECIMAL(28, 2) AS total_sale
    FROM first_sales
    GROUP BY ALL
)
SELECT
    *,
    total_sale::DOUBLE / nullif(sum(total_sale) OVER (PARTITION BY pay_date, buyer_province), 0) AS province_share
FROM cities
