WITH priced AS (
    SELECT
        p.modified_at::DATE AS paid_date,
        coalesce(b.code, '-1') AS brand_id,
        p.total_price,
        p.minus_value,
        coalesce(a.amount, 0) AS adjustment,
        (c.data ->> 'sub_order_status') = '7' AS refunded
    FROM first_line_payments p
    JOIN last_line_changes c ON c.sub_order_id = p.sub_order_id
    LEFT JOIN entries a ON a.lookup_key = 't_detail_expand_order' || p.sub_order_id
    LEFT JOIN entries b ON b.lookup_key = 't_item_bc' || p.item_id
)
SELECT
    paid_date,
    brand_id,
    count(*) AS paid_lines,
    sum(total_price)::DECIMAL(28, 2) AS gross,
    sum(minus_value)::DECIMAL(28, 2) AS discounts,
    sum(adjustment)::DECIMAL(28, 2) AS adjustments,
    sum(if(refunded, total_price - minus_value - adjustment, 0))::DECIMAL(28, 2) AS refunds,
    (gross - discounts - adjustments - refunds)::DECIMAL(28, 2) AS net
FROM priced
GROUP BY paid_date, brand_id
