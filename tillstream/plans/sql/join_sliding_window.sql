SELECT
    make_timestamp(l.w * 1000000) AS window_start,
    h.record_id AS header_record_id,
    l.record_id AS line_record_id,
    l.order_id,
    l.sub_order_id
FROM windowed_payments h
JOIN windowed_payments l ON l.order_id = h.order_id AND l.w = h.w
WHERE h.side = 'header' AND l.side = 'line'
