WITH headers AS (
    SELECT order_id, coalesce(data ->> 'pay_time', '') != '' AS paid, modified_at
    FROM changes
    WHERE topic = 'order_header_feed' AND record_id IN (SELECT record_id FROM orders_mirror)
),
compared AS (
    SELECT
        order_id,
        any_value(paid) AS paid,
        count(sub_order_id) AS lines,
        count(*) FILTER (sub_order_status = '1') AS open_lines,
        count(*) FILTER (sub_order_status = '4') AS paid_lines,
        max(greatest(h.modified_at, l.modified_at)) AS changed_at
    FROM headers h
    FULL JOIN order_lines_mirror_stream l USING (order_id)
    GROUP BY order_id
)
SELECT
    order_id,
    CASE
        WHEN paid IS NULL THEN 'no_header'
        WHEN lines = 0 THEN 'no_lines'
        WHEN NOT paid AND paid_lines > 0 THEN 'paid_line_of_unpaid_order'
        WHEN paid AND open_lines > 0 THEN 'open_line_of_paid_order'
    END AS problem,
    lines,
    open_lines,
    paid_lines,
    changed_at
FROM compared
WHERE problem IS NOT NULL
