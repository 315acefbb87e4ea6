WITH inserts AS (
    SELECT * FROM changes WHERE topic = 'order_header_feed' AND tp = 'INSERT'
),
openings AS (
    SELECT * FROM inserts QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY t, arrived_at, record_id) = 1
)
SELECT order_id, data ->> 'shop_id' AS shop_id, modified_at AS created_at
FROM openings o
WHERE NOT EXISTS (SELECT 1 FROM header_payments p WHERE p.order_id = o.order_id AND p.t <= o.t + 1800)
    AND t + 3600 < (SELECT max(t) FROM (SELECT t FROM inserts UNION ALL SELECT t FROM header_payments))
