WITH computed AS (
    SELECT
        run_no,
        pay_hour,
        count(DISTINCT order_id) AS total_order_num,
        sum(total_price)::DECIMAL(28, 2) AS total_sale,
        sum(buy_count)::BIGINT AS item_buy_num
    FROM (SELECT *, unnest([1, 2]) AS run_no FROM sales)
    WHERE in_scope AND (run_no = 2 OR arrived_at < '2024-03-08 20:30:00')
    GROUP BY run_no, pay_hour
),
loaded AS (
    SELECT unnest([1, 2]) AS run_no, * EXCLUDE (create_time) FROM stored_hour_totals
)
SELECT * FROM computed
UNION ALL
SELECT * FROM loaded ANTI JOIN computed USING (run_no, pay_hour)
