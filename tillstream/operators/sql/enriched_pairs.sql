SELECT
    p.* REPLACE ((p.deal_price - coalesce(adjustment.amount, 0))::DECIMAL(18, 2) AS deal_price),
    coalesce(merchandiser.code, '-1') AS buyer,
    coalesce(department.piece_1, '-1') AS dept_id,
    coalesce(department.piece_2, '-1') AS dept_name,
    coalesce(department.piece_3, '-1') AS buyer_group_name,
    coalesce(category.code, '-1') AS cid1,
    coalesce(brand.code, '-1') AS brand_id
FROM joined_pairs p
LEFT JOIN entries adjustment ON adjustment.lookup_key = 't_detail_expand_order' || p.sub_order_id
LEFT JOIN entries merchandiser ON merchandiser.lookup_key = 't_product_detail_new' || p.barcode
LEFT JOIN entries department ON department.lookup_key = 'bas_dapt_buyer_relation' || coalesce(merchandiser.code, '-1')
LEFT JOIN entries category ON category.lookup_key = 't_item_new' || p.item_id
LEFT JOIN entries brand ON brand.lookup_key = 't_item_bc' || p.item_id
