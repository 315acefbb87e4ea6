WITH sizes AS (SELECT unnest([5, 10, 30, 60, 300, 1800]) AS window_seconds),
spans AS (
    -- From the last even second at or before the earlier time to the later time.
    SELECT l.sub_order_id, abs(l.t - h.t) + abs(least(l.t, h.t) % 2) AS span
    FROM header_payments h
    JOIN line_payments l USING (order_id)
)
SELECT
    window_seconds,
    paid_sub_orders,
    count(span) AS pairs,
    count(DISTINCT sub_order_id) AS matched_sub_orders,
    matched_sub_orders / nullif(paid_sub_orders, 0) AS recall
FROM (SELECT *, (SELECT count(DISTINCT sub_order_id) FROM line_payments) AS paid_sub_orders FROM sizes)
LEFT JOIN spans ON span < window_seconds
GROUP BY window_seconds, paid_sub_orders
