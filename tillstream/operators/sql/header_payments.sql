SELECT * FROM changes
WHERE topic = 'order_header_feed'
    AND ((tp = 'UPDATE' AND (updata ->> 'pay_time') = '') OR (tp = 'INSERT' AND (data ->> 'pay_time') != ''))
