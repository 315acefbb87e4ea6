WITH published AS (
    SELECT
        sub_order_id, record_id, barcode, item_id,
        coalesce(nullif(body ->> 'buyer', ''), '-1') AS old_buyer,
        coalesce(nullif(dept_id, ''), '-1') AS old_dept_id,
        coalesce(nullif(dept_name, ''), '-1') AS old_dept_name,
        coalesce(nullif(buyer_group_name, ''), '-1') AS old_group,
        coalesce(nullif(body ->> 'cid1', ''), '-1') AS old_cid1,
        coalesce(nullif(body ->> 'brand_id', ''), '-1') AS old_brand_id
    FROM first_sales
),
retried AS (
    SELECT
        p.*,
        if(old_buyer = '-1', coalesce(m.code, '-1'), old_buyer) AS buyer,
        if(old_cid1 = '-1', coalesce(c.code, '-1'), old_cid1) AS cid1,
        if(old_brand_id = '-1', coalesce(b.code, '-1'), old_brand_id) AS brand_id,
        buyer != old_buyer OR old_dept_id = '-1' AS stale
    FROM published p
    LEFT JOIN entries m ON m.lookup_key = 't_product_detail_new' || barcode
    LEFT JOIN entries c ON c.lookup_key = 't_item_new' || item_id
    LEFT JOIN entries b ON b.lookup_key = 't_item_bc' || item_id
)
SELECT
    sub_order_id, record_id, buyer,
    if(stale, coalesce(d.piece_1, '-1'), old_dept_id) AS dept_id,
    if(stale, coalesce(d.piece_2, '-1'), old_dept_name) AS dept_name,
    if(stale, coalesce(d.piece_3, '-1'), old_group) AS buyer_group_name,
    cid1, brand_id,
    (buyer != old_buyer)::INT + (dept_id != old_dept_id)::INT + (dept_name != old_dept_name)::INT
        + (buyer_group_name != old_group)::INT + (cid1 != old_cid1)::INT + (brand_id != old_brand_id)::INT
        AS changed_fields
FROM retried
LEFT JOIN entries d ON d.lookup_key = 'bas_dapt_buyer_relation' || buyer
WHERE changed_fields > 0
