SELECT c.*, if(s.pay_hour IS NULL, 'inserted', 'updated') AS outcome, s.total_sale AS previous_sale
FROM hourly_sales_stream c
LEFT JOIN stored_hour_totals s ON s.pay_hour = c.pay_hour
UNION ALL
SELECT pay_hour, total_order_num, total_sale, item_buy_num, 'kept', total_sale
FROM stored_hour_totals
ANTI JOIN hourly_sales_stream USING (pay_hour)
