SELECT
    pay_hour,
    count(*) AS lines,
    sum(total_price)::DECIMAL(28, 2) AS total_sale,
    count(*) FILTER (late) AS late_lines,
    coalesce(sum(total_price) FILTER (late), 0)::DECIMAL(28, 2) AS late_sale,
    max(arrived_at) AS settled_at
FROM (SELECT *, arrived_at > date_trunc('hour', paid_at) + INTERVAL 90 MINUTES AS late FROM sales WHERE in_scope)
GROUP BY pay_hour
