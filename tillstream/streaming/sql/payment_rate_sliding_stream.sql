SELECT
    make_timestamp(w * 1000000) AS window_start,
    coalesce(nullif(item_id, ''), '-1') AS item_id,
    count(*) AS payments,
    sum(coalesce(buy_count, 0))::BIGINT AS units,
    sum(total_price)::DECIMAL(28, 2) AS revenue
FROM windowed_payments
JOIN line_payments USING (topic, record_id)
GROUP BY ALL
