SELECT record_id, order_id, sub_order_id, modified_at, total_price
FROM line_payments
WHERE record_id NOT IN (SELECT line_record_id FROM window_join_pairs)
    AND t + 1810 < (SELECT max(t) FROM header_payments)
    AND t + 1810 < (SELECT max(t) FROM line_payments)
