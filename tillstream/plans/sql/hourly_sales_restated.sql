WITH lines AS (
    SELECT
        p.total_price,
        strftime(try_cast(left(p.pay_time, 19) AS TIMESTAMP), '%Y%m%d%H') AS hour_then,
        if(l.sub_order_id IS NULL OR l.sub_order_status = '7', NULL, strftime(o.paid_at, '%Y%m%d%H')) AS hour_now
    FROM paid_lines_backfill p
    LEFT JOIN orders_mirror o ON o.order_id = p.order_id
    LEFT JOIN order_lines_mirror_stream l ON l.sub_order_id = p.sub_order_id
    WHERE p.bus_type IN ('0', '1') AND p.cid1 != '293' AND p.buy_count IS NOT NULL AND hour_then IS NOT NULL
        AND p.pay_time >= '0001' AND regexp_matches(p.pay_time, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
)
SELECT
    pay_hour,
    sum(if(hour_then = pay_hour, total_price, 0))::DECIMAL(28, 2) AS published_sale,
    sum(if(hour_now IS NULL, total_price, 0))::DECIMAL(28, 2) AS withdrawn_sale,
    sum(if(hour_now != pay_hour, total_price, 0))::DECIMAL(28, 2) AS moved_out_sale,
    sum(if(hour_then != pay_hour, total_price, 0))::DECIMAL(28, 2) AS moved_in_sale,
    sum(if(hour_now = pay_hour, total_price, 0))::DECIMAL(28, 2) AS restated_sale
FROM (SELECT *, unnest(list_distinct([hour_then, hour_now])) AS pay_hour FROM lines)
GROUP BY pay_hour
