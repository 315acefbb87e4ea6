-- Each header and line payment that share a window, flattened into a paid line.
SELECT
    l.sub_order_id,
    l.order_id,
    h.data ->> 'consumer_id' AS consumer_id,
    h.data ->> 'pay_time' AS pay_time,
    h.data ->> 'buyer_province' AS buyer_province,
    h.data ->> 'buyer_city' AS buyer_city,
    h.data ->> 'order_type' AS order_type,
    h.es,
    h.data ->> 'channel_id' AS channel_id,
    h.data ->> 'shop_id' AS shop_id,
    l.item_id,
    l.barcode,
    l.buy_count,
    l.total_price - l.minus_value AS deal_price,
    l.total_price,
    l.data ->> 'bus_type' AS bus_type,
    l.data ->> 'store_code' AS store_code,
    l.data ->> 'shop_type' AS shop_type,
    {
        precedence: [epoch(p.first_window_start)::BIGINT, h.t, l.t, h.record_id, l.record_id],
        earlier_t: least(h.t, l.t),
        joined_at: greatest(h.arrived_at, l.arrived_at),
        header_record_id: h.record_id,
        line_record_id: l.record_id
    } AS pair
FROM window_join_pairs p
JOIN header_payments h ON h.record_id = p.header_record_id
JOIN line_payments l ON l.record_id = p.line_record_id
