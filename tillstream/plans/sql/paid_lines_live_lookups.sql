WITH chosen AS (
    SELECT *, pair.joined_at AS looked_up_at FROM joined_pairs
    QUALIFY row_number() OVER (PARTITION BY sub_order_id ORDER BY pair.precedence) = 1
),
states AS (
    SELECT *, coalesce(changed_at, '-infinity') AS since FROM lookup_log
    QUALIFY row_number() OVER (PARTITION BY lookup_key, changed_at ORDER BY change_id DESC) = 1
)
SELECT
    sub_order_id,
    looked_up_at,
    deal_price - coalesce(a.amount, 0) AS deal_price,
    coalesce(m.code, '-1') AS buyer,
    coalesce(d.piece_1, '-1') AS dept_id,
    coalesce(d.piece_2, '-1') AS dept_name,
    coalesce(d.piece_3, '-1') AS buyer_group_name,
    coalesce(c.code, '-1') AS cid1,
    coalesce(b.code, '-1') AS brand_id
FROM chosen
ASOF LEFT JOIN states a ON a.lookup_key = 't_detail_expand_order' || sub_order_id AND looked_up_at >= a.since
ASOF LEFT JOIN states m ON m.lookup_key = 't_product_detail_new' || barcode AND looked_up_at >= m.since
ASOF LEFT JOIN states d ON d.lookup_key = 'bas_dapt_buyer_relation' || coalesce(m.code, '-1') AND looked_up_at >= d.since
ASOF LEFT JOIN states c ON c.lookup_key = 't_item_new' || item_id AND looked_up_at >= c.since
ASOF LEFT JOIN states b ON b.lookup_key = 't_item_bc' || item_id AND looked_up_at >= b.since
