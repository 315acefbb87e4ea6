WITH headers AS (
    SELECT * FROM changes
    WHERE topic = 'order_header_feed'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY modified_at DESC, arrived_at DESC, record_id DESC) = 1
        AND tp != 'DELETE'
),
encoded AS (
    SELECT
        order_id, data,
        flatten([
            if(point < 65536, [point], [55296 + (point - 65536) // 1024, 56320 + point % 1024])
            FOR point IN [unicode(letter)::BIGINT FOR letter IN string_split(order_id, '')]
        ]) AS code_units
    FROM headers
)
SELECT
    order_id,
    coalesce(l.sub_order_id, '') AS sub_order_id,
    (list_reduce(code_units, lambda total, unit: (total * 31 + unit) % 4294967296) % 32)::INT AS target_partition,
    h.data ->> 'shop_id' AS shop_id,
    h.data ->> 'pay_time' AS pay_time,
    l.data ->> 'item_id' AS item_id,
    l.data ->> 'sub_order_status' AS sub_order_status,
    l.buy_count,
    l.total_price,
    count(l.sub_order_id) OVER whole AS order_lines,
    coalesce(sum(l.total_price) OVER whole, 0)::DECIMAL(28, 2) AS order_total
FROM encoded h
LEFT JOIN (SELECT * FROM last_line_changes WHERE tp != 'DELETE') l USING (order_id)
WINDOW whole AS (PARTITION BY order_id)
