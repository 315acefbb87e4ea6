-- With both feeds in one delivery nothing is late, and the streams agree with the batch run.
SELECT * FROM orders_to_hourly_sales
