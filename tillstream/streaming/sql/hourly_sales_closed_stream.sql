SELECT * FROM hourly_sales_stream
WHERE strptime(pay_hour, '%Y%m%d%H') + INTERVAL 90 MINUTE <= (SELECT max(paid_at) FROM sales WHERE in_scope)
