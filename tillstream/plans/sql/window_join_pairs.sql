SELECT
    h.record_id AS header_record_id,
    l.record_id AS line_record_id,
    l.order_id,
    l.sub_order_id,
    l.t - h.t AS gap_seconds,
    count(*)::INT AS shared_windows,
    make_timestamp(min(l.w) * 1000000) AS first_window_start
FROM windowed_payments h
JOIN windowed_payments l ON l.order_id = h.order_id AND l.w = h.w
WHERE h.side = 'header' AND l.side = 'line'
GROUP BY ALL
