WITH matched AS (
    SELECT 'header' AS side, header_record_id AS record_id FROM window_join_pairs
    UNION ALL
    SELECT 'line', line_record_id FROM window_join_pairs
)
SELECT
    p.side, p.record_id, p.order_id, p.sub_order_id,
    if(count(other.t) = 0, 'no_counterpart', 'outside_window') AS reason,
    min(abs(other.t - p.t)) AS nearest_gap_seconds
FROM payments p
ANTI JOIN matched USING (side, record_id)
LEFT JOIN payments other ON other.order_id = p.order_id AND other.side != p.side
GROUP BY ALL
