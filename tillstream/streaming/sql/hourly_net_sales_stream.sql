WITH lines AS (
    SELECT
        date_trunc('hour', p.modified_at) AS paid_hour,
        p.total_price - p.minus_value AS paid,
        (c.data ->> 'sub_order_status') IS NOT DISTINCT FROM '7' AS refunded
    FROM first_line_payments p
    JOIN last_line_changes c ON c.sub_order_id = p.sub_order_id
)
SELECT
    paid_hour,
    count(*) AS paid_lines,
    count(*) FILTER (refunded) AS refunded_lines,
    sum(if(refunded, paid, 0))::DECIMAL(28, 2) AS refunds,
    sum(if(refunded, 0, paid))::DECIMAL(28, 2) AS net
FROM lines
GROUP BY paid_hour
