SELECT
    strftime(try_cast(left(pay_time, 19) AS TIMESTAMP), '%Y%m%d%H') AS pay_hour,
    count(DISTINCT order_id) AS total_order_num,
    sum(total_price)::DECIMAL(28, 2) AS total_sale,
    sum(buy_count)::BIGINT AS item_buy_num
FROM paid_lines_backfill
WHERE bus_type IN ('0', '1') AND cid1 != '293' AND buy_count IS NOT NULL
    AND regexp_matches(pay_time, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND pay_time >= '0001'
    AND pay_hour IS NOT NULL
GROUP BY pay_hour
