WITH attempts AS (
    SELECT
        total_price,
        unnest(['buyer', 'category', 'brand', 'department']) AS dimension,
        unnest(['t_product_detail_new', 't_item_new', 't_item_bc', 'bas_dapt_buyer_relation']) AS prefix,
        unnest([barcode, item_id, item_id, coalesce(code, '-1')]) AS id
    FROM first_line_payments
    LEFT JOIN entries ON lookup_key = 't_product_detail_new' || barcode
)
SELECT
    dimension,
    coalesce(id, '') AS lookup_id,
    count(*) AS missed_lines,
    sum(total_price)::DECIMAL(28, 2) AS missed_revenue
FROM attempts
ANTI JOIN entries ON lookup_key = prefix || id AND lookup_value != ''
GROUP BY ALL
