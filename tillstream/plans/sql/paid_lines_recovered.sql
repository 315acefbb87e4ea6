WITH nearest AS (
    SELECT l.*, h.data AS header, h.es AS header_es, l.t - h.t AS gap_seconds
    FROM first_line_payments l
    JOIN header_payments h ON h.order_id = l.order_id
    WHERE l.sub_order_id NOT IN (SELECT sub_order_id FROM window_join_pairs)
    QUALIFY row_number() OVER (PARTITION BY l.sub_order_id ORDER BY abs(l.t - h.t), h.t, h.record_id) = 1
)
SELECT
    sub_order_id,
    order_id,
    header ->> 'consumer_id' AS consumer_id,
    header ->> 'pay_time' AS pay_time,
    header ->> 'buyer_province' AS buyer_province,
    header ->> 'buyer_city' AS buyer_city,
    header ->> 'order_type' AS order_type,
    header_es AS es,
    header ->> 'channel_id' AS channel_id,
    header ->> 'shop_id' AS shop_id,
    item_id,
    barcode,
    buy_count,
    (total_price - minus_value - coalesce(adjustment.amount, 0))::DECIMAL(18, 2) AS deal_price,
    total_price,
    data ->> 'bus_type' AS bus_type,
    data ->> 'store_code' AS store_code,
    data ->> 'shop_type' AS shop_type,
    coalesce(merchandiser.code, '-1') AS buyer,
    coalesce(department.piece_1, '-1') AS dept_id,
    coalesce(department.piece_2, '-1') AS dept_name,
    coalesce(department.piece_3, '-1') AS buyer_group_name,
    coalesce(category.code, '-1') AS cid1,
    coalesce(brand.code, '-1') AS brand_id,
    gap_seconds
FROM nearest
LEFT JOIN entries adjustment ON adjustment.lookup_key = 't_detail_expand_order' || sub_order_id
LEFT JOIN entries merchandiser ON merchandiser.lookup_key = 't_product_detail_new' || barcode
LEFT JOIN entries department ON department.lookup_key = 'bas_dapt_buyer_relation' || coalesce(merchandiser.code, '-1')
LEFT JOIN entries category ON category.lookup_key = 't_item_new' || item_id
LEFT JOIN entries brand ON brand.lookup_key = 't_item_bc' || item_id
