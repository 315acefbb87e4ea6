WITH newest AS (
    SELECT max(t) AS t FROM payments WHERE arrived_at < '2024-03-08 20:30:00' GROUP BY side
),
runs AS (
    SELECT *, if(pair.joined_at < '2024-03-08 20:30:00', 1, 2) AS run_no FROM enriched_pairs
)
SELECT sub_order_id, run_no, order_id, pay_time, deal_price, cid1
FROM runs
WHERE run_no = 1 OR (SELECT count(*) FROM newest) < 2 OR pair.earlier_t > (SELECT min(t) FROM newest) - 1805
QUALIFY row_number() OVER (PARTITION BY sub_order_id ORDER BY run_no, pair.precedence) = 1
