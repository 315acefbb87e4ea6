WITH RECURSIVE listings AS (
    SELECT item_id, barcode, sum(total_price) AS sale FROM first_sales WHERE item_id != '' GROUP BY ALL
),
reachable AS (
    SELECT DISTINCT item_id, item_id AS other FROM listings
    UNION
    SELECT r.item_id, b.item_id
    FROM reachable r
    JOIN listings a ON a.item_id = r.other
    JOIN listings b ON b.barcode = a.barcode AND b.barcode != ''
)
SELECT
    r.item_id,
    min(r.other) AS group_id,
    count(DISTINCT r.other) AS group_items,
    sum(l.sale)::DECIMAL(28, 2) AS group_sale
FROM reachable r
JOIN listings l ON l.item_id = r.other
GROUP BY r.item_id
