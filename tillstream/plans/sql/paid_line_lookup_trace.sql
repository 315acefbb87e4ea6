WITH asked AS (
    SELECT
        sub_order_id,
        unnest(['adjustment', 'buyer', 'department', 'category', 'brand']) AS dimension,
        unnest([
            't_detail_expand_order' || sub_order_id,
            't_product_detail_new' || barcode,
            'bas_dapt_buyer_relation' || buyer,
            't_item_new' || item_id,
            't_item_bc' || item_id
        ]) AS lookup_key,
        unnest([NULL, buyer, concat_ws('_', dept_id, dept_name, buyer_group_name), cid1, brand_id]) AS published
    FROM paid_lines_backfill
)
SELECT sub_order_id, dimension, lookup_key, lookup_value, coalesce(published, amount::VARCHAR, '0.00') AS result
FROM asked
LEFT JOIN entries USING (lookup_key)
