-- With both feeds in one delivery nothing is late, so each window that they have both passed fires once.
WITH members AS (
    SELECT * FROM windowed_payments
    WHERE w + 5 <= (SELECT min(t) FROM (SELECT max(t) AS t FROM payments GROUP BY side))
    QUALIFY row_number() OVER (PARTITION BY order_id, sub_order_id, t, w ORDER BY record_id) = 1
)
SELECT
    make_timestamp(w * 1000000) AS window_start,
    order_id,
    0 AS firing_no,
    'on_time' AS cause,
    h.record_id AS header_record_id,
    l.record_id AS line_record_id,
    l.sub_order_id
FROM members h
JOIN members l USING (order_id, w)
WHERE h.side = 'header' AND l.side = 'line'
