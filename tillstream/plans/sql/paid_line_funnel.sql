SELECT
    p.modified_at::DATE AS paid_date,
    CASE
        WHEN l.sub_order_id IS NULL THEN 'no_header_in_window'
        WHEN try_cast(left(l.pay_time, 19) AS TIMESTAMP) IS NULL OR l.pay_time < '0001'
            OR NOT regexp_matches(l.pay_time, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN 'bad_pay_time'
        WHEN l.buy_count IS NULL THEN 'bad_buy_count'
        WHEN l.bus_type IN ('0', '1') AND l.cid1 != '293' THEN 'counted'
        ELSE 'out_of_scope'
    END AS outcome,
    count(*) AS sub_orders,
    sum(coalesce(l.total_price, p.total_price))::DECIMAL(28, 2) AS revenue
FROM first_line_payments p
LEFT JOIN paid_lines_backfill l ON l.sub_order_id = p.sub_order_id
GROUP BY ALL
